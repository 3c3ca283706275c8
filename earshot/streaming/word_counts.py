"""Streaming word count jobs over the sentence stream. State never expires, so late rows are always counted."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, sha2, unhex

from earshot.analytics.activity import find_trending_words
from earshot.analytics.sketches import merge_heavy_hitters
from earshot.analytics.words import count_words_by_batch, count_words, running_counts
from earshot.functions.times import HOUR, hour_start, period_number, utc_hour
from earshot.jobs.word_counts import add_counts, get_counts_table
from earshot.operators.redelivery import deduplicate_batch
from earshot.operators.rows import drop_nulls, split_words
from earshot.sources.tables import MAX_PENDING
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import cached, materialize, observe_metrics
from earshot.storage.state_table import VERSION_COLUMN, StateTable
from earshot.streaming.job import Job, OutOfOrderError, Running


def start_word_count(job: Job, sentences: DataFrame) -> Running:
    """Maintain a running count of each word in the ``counts`` table."""
    return job.publish(count_words(sentences), "counts", ["word"], bucketed=True)


def start_replay_word_count(job: Job, replayed_sentences: DataFrame) -> Running:
    """Maintain word ``counts`` for a replay, with the first and last ``replay_batch`` containing each word."""
    counts = (
        split_words(replayed_sentences, "sentence", "replay_batch")
        .groupBy("word")
        .agg(
            count("*").alias("count"),
            F.min("replay_batch").alias("first_batch"),
            F.max("replay_batch").alias("last_batch"),
        )
    )
    return job.publish(counts, "counts", ["word"], bucketed=True)


def start_versioned_word_count(
    job: Job, sentences: DataFrame, max_pending: int = MAX_PENDING
) -> Running:
    """Maintain the ``counts`` table with one version per ``batch_id``, so that any past state can be read.

    ``sentences`` must deliver complete batches in order. The job's result is the change history.
    """
    counts = open_counts_table(sentences.sparkSession, job.path("counts"))
    query = job.start_in_order(
        sentences.select("batch_id", "sentence"),
        partial(add_versions, counts),
        max_pending,
    )
    return Running([query], lambda: read_count_history(counts))


def open_counts_table(spark: SparkSession, path: str) -> StateTable:
    return StateTable(
        spark, path, "word string, added bigint, count bigint", ["word"], bucketed=True
    )


def read_count_history(
    counts: StateTable, version: int | None = None, matching: DataFrame | None = None
) -> DataFrame:
    """Read the history of a table from ``open_counts_table``, exposing each row's version as ``batch_id``."""
    return counts.history(version, matching).select(
        col(VERSION_COLUMN).alias("batch_id"), "word", "added", "count"
    )


def add_versions(counts: StateTable, sentences: DataFrame, epoch: int) -> list[int]:
    """Commit a version per batch in ``sentences`` and return the IDs. A retried ``epoch`` adds only missing versions."""
    with cached(count_words_by_batch(sentences)) as increments:
        batch_ids = sorted(
            row.batch_id for row in increments.select("batch_id").distinct().collect()
        )
        latest_version = counts.latest_version()
        missing_versions = [
            batch_id
            for batch_id in batch_ids
            if latest_version is None or batch_id > latest_version
        ]
        if missing_versions != batch_ids and counts.notes()["epoch"] != epoch:
            raise OutOfOrderError(batch_ids[0], latest_version)
        if missing_versions:
            previous_counts = counts.read(matching=increments.select("word"))
            changes = running_counts(
                increments.filter(col("batch_id") >= missing_versions[0]),
                previous_counts,
            )
            counts.upsert_versions(
                changes.withColumnRenamed("batch_id", VERSION_COLUMN),
                missing_versions,
                {"epoch": epoch},
            )
    return batch_ids


def start_deduplicated_word_count(job: Job, sentences: DataFrame) -> Running:
    """Maintain word ``counts``, deduplicating rows by ID and text no matter how far apart they arrive.

    The ``counted`` table stores the ID and digest of every sentence counted so far.
    """
    spark = sentences.sparkSession
    counts = get_counts_table(spark, job.path("counts"))
    seen_keys = AppendTable(
        spark, job.path("counted"), "sentence_id bigint, digest binary"
    )

    def process_batch(batch: DataFrame, epoch: int) -> None:
        with cached(
            deduplicate_batch(
                batch, seen_keys.read(before=epoch), seen_keys.schema.names
            )
        ) as new_sentences:
            seen_keys.append(new_sentences, epoch)
            add_counts(counts, count_words(new_sentences), epoch)
        counts.tidy()

    digest = unhex(sha2("sentence", 256)).alias("digest")
    hashed_sentences = drop_nulls(sentences, "sentence").select(
        "sentence_id", digest, "sentence"
    )
    return Running([job.start(hashed_sentences, process_batch)], counts.read)


def start_hourly_word_count(job: Job, sentences: DataFrame) -> Running:
    """Maintain ``hourly_counts`` per UTC hour of event time. Rows without a timestamp go to ``quarantine``."""
    hourly_counts, hourly_table = _hourly_counts(job, sentences)
    null_timestamp_rows = sentences.filter(col("emitted_at").isNull())
    return Running(
        [
            job.keep_current(hourly_counts, hourly_table),
            job.quarantine(null_timestamp_rows),
        ],
        hourly_table.read,
    )


def start_trending_words(
    job: Job, sentences: DataFrame, hours: int = 3, top: int = 10
) -> Running:
    """Maintain the fastest-rising words of each sliding window in the ``trending`` table.

    After each micro-batch, only the windows that depend on a changed hour are re-ranked.
    """
    job.pin(sentences.sparkSession, hours=hours, top=top)
    hourly_counts, hourly_table = _hourly_counts(job, sentences)
    schema = "window_start timestamp, rank int, word string, count bigint, previous bigint, lift double"
    trending_table = StateTable(
        sentences.sparkSession, job.path("trending"), schema, ["window_start", "rank"]
    )

    def update_rankings(version: int) -> None:
        changed_hours = (
            hourly_table.changes(version)
            .select(period_number("hour_start", HOUR).alias("hour"))
            .distinct()
        )
        window_starts = explode(
            sequence(col("hour") + 1 - hours, col("hour") + hours)
        ).alias("start")
        windows, bounds = observe_metrics(
            changed_hours.select(window_starts),
            first=F.min("start"),
            last=F.max("start"),
        )
        windows = materialize(windows).select(
            hour_start(col("start")).alias("window_start")
        )
        if bounds.get["first"] is not None:
            first_hour = hour_start(lit(bounds.get["first"] - hours))
            last_hour = hour_start(lit(bounds.get["last"] + hours))
            rankings = find_trending_words(
                hourly_table.read().filter(
                    col("hour_start").between(first_hour, last_hour)
                ),
                hours,
                top,
            )
            # Counts only increase, so an updated ranking is never shorter than the one it overwrites.
            trending_table.upsert(
                rankings.join(windows, "window_start", "left_semi"), version
            )
        trending_table.tidy()

    return Running(
        [job.keep_current(hourly_counts, hourly_table, then=update_rankings)],
        trending_table.read,
    )


def start_frequent_words(
    job: Job, sentences: DataFrame, share: float = 0.001
) -> Running:
    """Track heavy hitters, the words above ``share`` of all occurrences, in the fixed-size ``summary`` table.

    Every heavy hitter is reported, and no word below half that share is. ``count_estimate`` never overestimates,
    and underestimates by at most a quarter of ``share`` times the total number of occurrences.
    """
    job.pin(sentences.sparkSession, share=share)
    summary = StateTable(
        sentences.sparkSession,
        job.path("summary"),
        "word string, count bigint",
        ["word"],
    )
    capacity = math.ceil(4 / share)

    def process_batch(batch: DataFrame, epoch: int) -> None:
        with cached(count_words(batch)) as counts:
            total = summary.notes().get("total", 0) + (
                counts.agg(F.sum("count")).first()[0] or 0
            )
            summary.replace(
                merge_heavy_hitters(summary.read(), counts, capacity),
                epoch,
                {"total": total},
            )
        summary.tidy()

    def read_frequent_words() -> DataFrame:
        version = summary.latest_version()
        is_frequent = col("count") >= summary.notes(version).get("total", 0) * share / 2
        return (
            summary.read(version)
            .filter(is_frequent)
            .withColumnRenamed("count", "count_estimate")
        )

    return Running(
        [job.start(sentences.select("sentence"), process_batch)], read_frequent_words
    )


def _hourly_counts(job: Job, sentences: DataFrame) -> tuple[DataFrame, StateTable]:
    counts = count_words(
        drop_nulls(sentences, "emitted_at"), utc_hour("emitted_at").alias("hour_start")
    )
    table = StateTable(
        sentences.sparkSession,
        job.path("hourly_counts"),
        counts.schema,
        ["hour_start", "word"],
    )
    return counts, table
