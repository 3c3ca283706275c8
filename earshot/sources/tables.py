"""Batch and streaming readers for the input tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.storage.paths import StorePath
from earshot.storage.state_table import StateTable

SCHEMAS = {
    "sentences": (
        "sentence_id bigint, batch_id bigint, source_name string, tweeter string, emitted_at timestamp,"
        " sentence string"
    ),
    "requests": "request_id bigint, batch_id bigint, requested_at timestamp, function_name string, args string",
    "url_tweeters": "url string, tweeters array<string>",
    "tweeter_followers": "tweeter string, followers array<string>",
    "url_posts": "post_id bigint, batch_id bigint, posted_at timestamp, url string, tweeter string",
    "follow_changes": (
        "change_id bigint, batch_id bigint, changed_at timestamp, tweeter string, follower string,"
        " change_type string"
    ),
    "queue_messages": "message_id bigint, batch_id bigint, payload string",
    "watched_sentences": "watch_id bigint, sentence string",
    "documents": "doc_id bigint, text string",
}

# Maximum number of files per micro-batch.
MAX_PENDING = 20


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, or the latest published version of a state table."""
    if StateTable.exists(spark, path):
        return (
            StateTable.open(spark, path)
            .read()
            .select(*StructType.fromDDL(schema).names)
        )
    return spark.read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_pending: int | None = MAX_PENDING
) -> DataFrame:
    """Stream the Parquet files under ``path`` as they appear, or the single file at ``path``.

    Each micro-batch reads the oldest ``max_pending`` unprocessed files. With ``None`` it reads all of them,
    so files published together as one directory are never split across micro-batches.
    """
    source_path = StorePath(spark, path)
    columns = StructType.fromDDL(schema).names
    # By default, Spark silently skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_pending is not None:
        reader = reader.option("maxFilesPerTrigger", max_pending)
    if source_path.is_file():
        # The file source accepts only directories and globs, so match the single file with a glob.
        parent, separator, filename = str(source_path).rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}").select(*columns)
    has_partition_columns = source_path.has_match(f"{{{','.join(columns)}}}=*")
    return (
        reader.option("recursiveFileLookup", not has_partition_columns)
        .parquet(str(source_path))
        .select(*columns)
    )


class Tables:
    """Reader for a directory that stores each input table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = StorePath(spark, data_dir)

    def path(self, name: str) -> str:
        return str(self._folder / f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str, max_pending: int | None = MAX_PENDING) -> DataFrame:
        return read_stream(self._spark, self.path(name), SCHEMAS[name], max_pending)

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """Return the lookup tables used to compute reach: ``url_tweeters`` and ``tweeter_followers``."""
        return self.read("url_tweeters"), self.read("tweeter_followers")
