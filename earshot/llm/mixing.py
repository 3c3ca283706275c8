"""Mix sources to target weights by sampling on a hash of the document id.

If a source's target is 1.4 times its size, every document is included once, and a second time if its hash is
below a threshold covering 40% of the source's words. The threshold is computed from histograms of word counts by
hash bucket, which avoids sorting documents. Samples are nested: a larger budget selects a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.operators.joins import broadcast_if_small, lookup_join
from earshot.operators.ordering import number_rows
from earshot.session import create_small_df
from earshot.storage.scratch import materialize, observe_metrics, scratch_scope

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
# Number of threshold bits resolved by each histogram pass.
BUCKET_BITS = 10


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(sources, [asc_nulls_last("source")], "place")
        weights = lit([float(weight) for weight in cycle])
        return numbered.withColumn(
            "weight", get(weights, (col("place") % len(cycle)).cast("int"))
        ).drop("place")

    return add_weights


class SourceMix:
    """A sampling plan that sets how many times each row of ``documents`` (``doc_id``, ``source``, ``text``) appears.

    The total word count times ``budget`` is allocated to sources by weight. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed among the other sources. Documents are never split,
    so a source can miss its target by up to half a document, regardless of that document's length.

    Null text has zero words, and a null source is treated as a separate source. Sources with no words or no weight
    are excluded. Duplicate rows are all counted, and rows in a source with the same id (including null) get the
    same number of copies. Other columns do not affect sampling. Empty input gives an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )
        self._documents = documents
        # Wrap the source in an array to make the join key null-safe.
        self._address = [
            array("source").alias("key"),
            shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS).alias(
                "hash"
            ),
        ]
        word_count = (
            coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size")
        )
        self._sizes = materialize(
            documents.select("doc_id", "source", *self._address, word_count)
        )
        with scratch_scope() as keep:
            sources = materialize(
                self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
            quotas = keep(
                _compute_thresholds(
                    self._sizes, _compute_targets(weights(sources), budget, max_epochs)
                )
            )
        self._quotas = broadcast_if_small(
            quotas, 96 + coalesce(octet_length(get("key", 0)), lit(0))
        )

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``source``, ``copies``.
        """
        sampled_words = (col("size") * _copy_count()).alias("taken")
        return lookup_join(self._sizes, self._quotas, "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            _copy_count().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated according to its copy count."""
        rows = lookup_join(
            self._documents.select(struct("*").alias("row"), *self._address),
            self._quotas,
            "key",
        )
        return rows.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
            "row.*"
        )


def _copy_count() -> Column:
    return col("epochs") + (col("hash") < col("threshold")).cast("int")


def _compute_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        totals = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*totals).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and the hash ``threshold`` below which documents get an extra copy.

    While a source is unresolved (``open``), its threshold is the start of the boundary bucket, where the cumulative
    word count reaches the target, and ``missing`` is the number of words still needed from that bucket. Only the
    boundary bucket is included in the next, finer histogram.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remaining_words = col("target") - epochs * col("source_size")
    quotas = targets.select(
        array("source").alias("key"), "source_size", "target"
    ).withColumns(
        {
            "epochs": epochs,
            "threshold": lit(0).cast("long"),
            "missing": remaining_words,
            "open": remaining_words > 0,
        }
    )
    boundary_docs = doc_sizes.select("key", "hash", "size")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        quotas, observation = observe_metrics(
            _refine_thresholds(quotas, boundary_docs, shift), open=count_if("open")
        )
        quotas = materialize(quotas)
        if not observation.get["open"]:
            break
        buckets = quotas.filter("open").select("key", col("threshold").alias("bucket"))
        bucketed_docs = boundary_docs.withColumn("bucket", _bucket(shift))
        boundary_docs = materialize(
            lookup_join(bucketed_docs, buckets, ["key", "bucket"], "left_semi").drop(
                "bucket"
            )
        )
    return quotas.drop("missing", "open")


def _refine_thresholds(
    quotas: DataFrame, documents: DataFrame, shift: int
) -> DataFrame:
    """Advance each unresolved source's threshold to the bucket where the cumulative word count reaches ``missing``."""
    histogram = documents.groupBy("key", _bucket(shift).alias("bucket")).agg(
        F.sum("size").alias("words"), (F.min("hash") < F.max("hash")).alias("divisible")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - col("words")
    boundary_buckets = (
        lookup_join(
            histogram, quotas.filter("open").select("key", "missing"), "key", "inner"
        )
        .select(
            "key",
            "bucket",
            "words",
            "divisible",
            (col("missing") - preceding_words).alias("rest"),
        )
        .filter("rest > 0 AND rest <= words")
    )
    # A bucket with a single hash cannot be split, so include it if at least half of its words are needed.
    include_bucket = ~col("divisible") & (2 * col("rest") >= col("words"))
    updates = {
        "threshold": coalesce(
            col("bucket") + include_bucket.cast("long") * 2**shift, "threshold"
        ),
        "missing": col("rest"),
        "open": coalesce("divisible", lit(False)),
    }
    return (
        quotas.join(boundary_buckets, "key", "left")
        .withColumns(updates)
        .select(*quotas.columns)
    )


def _bucket(shift: int) -> Column:
    """Return the lower bound of the document's hash bucket."""
    return shiftleft(shiftright("hash", shift), shift)
