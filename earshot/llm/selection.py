"""Filter and sample corpus documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from earshot.operators.joins import broadcast_if_small

# Estimated size of a broadcast table row holding an id and one or two flags.
ID_ROW_BYTES = 32


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` using ``decisions``, which has a ``doc_id`` and ``kept`` flag for each row.

    Rows sharing an id are retained if any of them is marked kept, and are deduplicated by text. Rows with a null id
    are always retained. Only rejected or duplicate ids are joined, so the texts are not shuffled as long as that
    set is small enough to broadcast.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    rejected_or_duplicate_ids = broadcast_if_small(
        decisions_by_id.filter("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"),
        ID_ROW_BYTES,
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    retained = join_on_doc_id(rejected_or_duplicate_ids, "left_anti")
    duplicate_ids = rejected_or_duplicate_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return retained
    return retained.union(
        join_on_doc_id(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` ids and join their documents with ``labels`` (``doc_id``, ``label``).

    Ids are sampled by hash, so the result is deterministic. Labels other than 0 and 1 are ignored, and an id with
    both labels resolves to 1.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return documents.join(broadcast_if_small(sampled_labels, ID_ROW_BYTES), "doc_id")
