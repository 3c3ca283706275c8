"""Batched access to user-defined read-only lookups, such as a key-value store client."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from earshot.analytics.reach import compute_request_reach
from earshot.operators.audience import url_posters
from earshot.operators.ordering import RUN_COLUMN, sort_into_runs
from earshot.operators.python_tasks import to_python_rows, python_values
from earshot.session import get_parallelism
from earshot.storage.paths import StorePath
from earshot.storage.scratch import materialize

# Number of rows a ``BucketStore`` decodes per record batch.
_ROWS_PER_READ = 8_192

Lookup = Callable[[list], Sequence]
# Repartitions a DataFrame, given the name of its key column.
Partitioner = Callable[[DataFrame, str], DataFrame]


def bulk_lookup(
    rows: DataFrame,
    key: str,
    connect: Callable[[], Lookup],
    output_ddl: str,
    keys_per_call: int = 5_000,
) -> DataFrame:
    """Look up each row's ``key`` and add the value as the column ``output_ddl``, e.g. ``"entries bigint"``.

    ``connect`` is called once per task. The lookup it returns takes a list of distinct non-null keys and
    returns their values in the same order, with None for missing keys. Supports batch and streaming DataFrames.
    """
    (output_field,) = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(output_field.dataType)

    @arrow_udf(output_field.dataType)
    def fetch_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = connect()
        for batch in batches:
            keys = python_values(batch)
            distinct_keys = [key for key in dict.fromkeys(keys) if key is not None]
            values_by_key = {}
            for start in range(0, len(distinct_keys), keys_per_call):
                key_chunk = distinct_keys[start : start + keys_per_call]
                values_by_key.update(zip(key_chunk, lookup(key_chunk), strict=True))
            yield pa.array([values_by_key.get(key) for key in keys], arrow_type)

    return rows.withColumn(output_field.name, fetch_values(key))


def evenly(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(get_parallelism(rows.sparkSession), key)


def compute_reach_via_lookups(
    requests: DataFrame,
    connect_posters: Callable[[], Lookup],
    connect_followers: Callable[[], Lookup],
    url_partitioner: Partitioner = evenly,
    account_partitioner: Partitioner = evenly,
) -> DataFrame:
    """Run ``compute_request_reach`` with poster and follower lists fetched through ``bulk_lookup``.

    Each distinct URL and each distinct poster is looked up once. Posters are repartitioned between the two
    lookups, so the posters of a popular URL are distributed across tasks.
    """
    urls = url_partitioner(requests.select(col("args").alias("url")).distinct(), "url")
    posters = materialize(
        bulk_lookup(urls, "url", connect_posters, "tweeters array<string>")
    )
    posters = posters.where("tweeters IS NOT NULL")
    accounts = account_partitioner(
        url_posters(posters).select("tweeter").distinct(), "tweeter"
    )
    followers = materialize(
        bulk_lookup(accounts, "tweeter", connect_followers, "followers array<string>")
    )
    return compute_request_reach(requests, posters, followers)


@dataclass(frozen=True)
class BucketStore:
    """A key-value store with string keys, backed by hash-bucketed Parquet files that tasks read directly."""

    uri: str
    buckets: int

    @classmethod
    def write(
        cls, pairs: DataFrame, path: str, keys_per_bucket: int = 250_000
    ) -> BucketStore:
        """Write a DataFrame of unique keys and their values, in that column order, to the new directory ``path``."""
        store = cls(
            StorePath(pairs.sparkSession, path).uri(),
            max(1, math.ceil(pairs.count() / keys_per_bucket)),
        )
        bucketed_df = pairs.toDF("key", "value").withColumn(
            "bucket", store._bucket_of("key")
        )
        bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(path)
        return store

    def arrange(self, rows: DataFrame, key: str) -> DataFrame:
        """Sort ``rows`` by bucket so that each task reads only a few buckets. A hot key still spans many tasks."""
        return sort_into_runs(rows, [self._bucket_of(key)]).drop(RUN_COLUMN)

    def connect(self) -> Lookup:
        fs, root = FileSystem.from_uri(self.uri)

        # Cache the bucket in Arrow format, which is several times smaller than Python objects.
        # Only the requested values are converted.
        @lru_cache(maxsize=1)
        def load_bucket(bucket: int) -> list[pa.RecordBatch]:
            batches = []
            for file_info in fs.get_file_info(
                FileSelector(f"{root}/bucket={bucket}", allow_not_found=True)
            ):
                if file_info.extension == "parquet":
                    with pq.ParquetFile(file_info.path, filesystem=fs) as parquet_file:
                        batches += parquet_file.iter_batches(
                            _ROWS_PER_READ, use_threads=False
                        )
            return batches

        def get_bucket_id(key: str) -> int:
            return zlib.crc32(key.encode()) % self.buckets

        def lookup(keys: list[str]) -> list:
            values_by_key = {}
            for bucket, group in groupby(
                sorted(keys, key=get_bucket_id), get_bucket_id
            ):
                bucket_keys = pa.array(list(group))
                for batch in load_bucket(bucket):
                    values_by_key.update(
                        to_python_rows(
                            batch.filter(pc.is_in(batch["key"], bucket_keys)).columns
                        )
                    )
            return [values_by_key.get(key) for key in keys]

        return lookup

    def _bucket_of(self, key: str) -> Column:
        return crc32(col(key).cast("binary")) % self.buckets
