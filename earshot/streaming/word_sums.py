"""Streaming jobs that answer word-list requests from counts that are still being updated."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct

from earshot.jobs.word_counts import sum_stored_words
from earshot.operators.joins import total_as_of
from earshot.operators.requests import (
    WORDS_FUNCTION,
    explode_request_words,
    filter_by_function,
    sum_per_request,
)
from earshot.operators.rows import drop_nulls
from earshot.sources.tables import MAX_PENDING
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import cached
from earshot.storage.state_table import StateTable
from earshot.streaming.job import Job, Running
from earshot.streaming.word_counts import (
    add_versions,
    read_count_history,
    open_counts_table,
)


class WordSumService:
    """Counts words in the sentence stream and answers each request from the counts as of its ``batch_id``.

    Both streams run as one query, so they stop and resume together. Sentences must arrive as complete batches
    in order; requests may be early or late. A request whose batch has not been counted yet is buffered in the
    ``waiting`` table, so arrival time never changes a response.

    The counts of the last ``kept_versions`` batches are retained, and older versions are compacted periodically.
    A request for a batch that is no longer retained is written to the ``expired`` table.
    """

    def __init__(self, spark: SparkSession, job: Job, kept_versions: int = 100):
        self._job = job
        self._kept_versions = kept_versions
        self.counts = open_counts_table(spark, job.path("counts"))
        self.responses = AppendTable(
            spark, job.path("responses"), "request_id bigint, sum bigint"
        )
        self.waiting = StateTable(
            spark,
            job.path("waiting"),
            "request_id bigint, batch_id bigint, args string",
            ["request_id"],
        )
        self.expired = AppendTable(spark, job.path("expired"), self.waiting.schema)

    def start(
        self, sentences: DataFrame, requests: DataFrame, max_pending: int = MAX_PENDING
    ) -> Running:
        if self.waiting.notes().get("closed"):
            raise RuntimeError(
                f"the job {self._job.name!r} was closed, and takes no further input"
            )
        combined_stream = sentences.select("batch_id", "sentence").unionByName(
            filter_by_function(requests, WORDS_FUNCTION).select(
                *self.waiting.schema.names
            ),
            allowMissingColumns=True,
        )
        return Running(
            [self._job.start_in_order(combined_stream, self._handle, max_pending)],
            self.responses.read,
        )

    def close(self) -> DataFrame:
        """Mark the end of the sentence stream and answer all pending requests. The job must be stopped first."""
        pending_requests = self.waiting.read()
        epoch = self.waiting.next_version()
        if self.responses.has(epoch) and not self.responses.notes(epoch).get("closed"):
            raise RuntimeError(
                f"the job {self._job.name!r} stopped in mid-batch; resume it before closing it"
            )
        if not pending_requests.isEmpty():
            self.responses.append(
                sum_words_as_of(pending_requests, self.counts), epoch, {"closed": True}
            )
            self.waiting.replace(pending_requests.limit(0), epoch, {"closed": True})
        return self.responses.read()

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        is_request = col("request_id").isNotNull()
        add_versions(self.counts, batch.filter(~is_request), epoch)
        is_ready = coalesce(
            col("batch_id") <= lit(self.counts.latest_version()), lit(False)
        )
        is_expired = coalesce(
            col("batch_id") < lit(self.counts.retired_below()), lit(False)
        )
        with cached(
            batch.filter(is_request).drop("sentence").unionByName(self.waiting.read())
        ) as requests:
            max_version, expired_count = (
                requests.filter(is_ready)
                .agg(F.max("batch_id"), count_if(is_expired))
                .first()
            )
            if expired_count:
                self.expired.append(requests.filter(is_expired), epoch)
            ready_requests = requests.filter(
                is_ready & ~is_expired & lit(max_version is not None)
            )
            self.responses.append(
                sum_words_as_of(ready_requests, self.counts, max_version), epoch
            )
            self.waiting.replace(requests.filter(~is_ready), epoch)
        self.waiting.tidy()
        self.counts.tidy(keep=self._kept_versions)


def sum_words_as_of(
    requests: DataFrame, counts: StateTable, max_version: int | None = None
) -> DataFrame:
    """Return each request's ``sum`` as of its ``batch_id``. Reads only the words' buckets, up to ``max_version``."""
    requested_words = explode_request_words(requests, "batch_id")
    history = read_count_history(
        counts, max_version, matching=drop_nulls(requested_words, "word").select("word")
    )
    return sum_per_request(
        total_as_of(requested_words, history, "word", "count"), "count", "sum"
    )


def start_standing_word_sums(
    job: Job,
    sentences: DataFrame,
    watched_sentences: DataFrame,
    max_pending: int = MAX_PENDING,
) -> Running:
    """Maintain versioned word ``counts`` and append each watched sentence's word sum per version to ``responses``.

    ``sentences`` must deliver complete batches in order.
    """
    counts = open_counts_table(sentences.sparkSession, job.path("counts"))
    schema = "watch_id bigint, batch_id bigint, sum bigint"
    responses = AppendTable(sentences.sparkSession, job.path("responses"), schema)

    def process_batch(batch: DataFrame, epoch: int) -> None:
        if not responses.has(epoch):
            versions = lit(add_versions(counts, batch, epoch)).cast("array<bigint>")
            requests = watched_sentences.withColumn(
                "batch_id", explode(versions)
            ).select(
                struct("watch_id", "batch_id").alias("request_id"),
                "batch_id",
                col("sentence").alias("args"),
            )
            responses.append(
                sum_words_as_of(requests, counts).select("request_id.*", "sum"), epoch
            )
        counts.tidy()

    query = job.start_in_order(
        sentences.select("batch_id", "sentence"), process_batch, max_pending
    )
    return Running([query], responses.read)


def start_latest_word_sum(
    job: Job, requests: DataFrame, counts: StateTable, wait_seconds: float | None = 600
) -> Running:
    """Answer requests immediately from the latest committed version of ``counts``, which another job updates.

    Each micro-batch reads one version and records it in ``responses``. Startup blocks until the first version
    exists, and times out after ``wait_seconds``. If ``wait_seconds`` is None, the job starts without waiting,
    and requests that arrive before the first version get a null version and a sum of 0.
    """
    schema = "request_id bigint, version bigint, sum bigint"
    responses = AppendTable(requests.sparkSession, job.path("responses"), schema)

    def process_batch(batch: DataFrame, epoch: int) -> None:
        responses.append(sum_stored_words(batch, counts), epoch)

    start_time = time.monotonic()
    while wait_seconds is not None and counts.latest_version() is None:
        if time.monotonic() - start_time > wait_seconds:
            raise TimeoutError(
                f"no counts appeared within {wait_seconds} seconds; is the counting job running?"
            )
        time.sleep(0.1)
    return Running(
        [
            job.start(
                filter_by_function(requests, WORDS_FUNCTION).select(
                    "request_id", "args"
                ),
                process_batch,
            )
        ],
        responses.read,
    )
