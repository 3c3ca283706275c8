"""Jobs that monitor the sentence stream for a target sentence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from earshot.analytics.matches import (
    count_matches,
    hourly_match_rates,
    build_match_log_lines,
    source_totals,
)
from earshot.operators.ordering import sort_by_row_number
from earshot.operators.rows import filter_equal
from earshot.sources.generator import TARGET_SENTENCE
from earshot.sources.tables import MAX_PENDING
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import cached
from earshot.streaming.job import Job, Running, last_batch_id

LINES_PER_FILE = 2_000_000


def start_match_count(
    job: Job, sentences: DataFrame, target: str = TARGET_SENTENCE
) -> Running:
    """Publish the running match count to the ``count`` table after each micro-batch."""
    job.pin(sentences.sparkSession, target=target)
    count_job = job.publish(count_matches(sentences, target), "count", keys=[])
    total = coalesce(F.max("match_count"), lit(0)).alias("match_count")
    return Running(count_job.queries, lambda: count_job.read().agg(total))


def start_match_log(
    job: Job,
    sentences: DataFrame,
    target: str = TARGET_SENTENCE,
    max_pending: int = MAX_PENDING,
) -> Running:
    """Write a numbered line for each match to the ``matches`` table and to text files under ``log``.

    ``sentences`` must deliver complete batches in ``batch_id`` order.
    """
    spark = sentences.sparkSession
    job.pin(spark, target=target)
    schema = "match_no bigint, batch_id bigint, sentence_id bigint, line string"
    table = AppendTable(spark, job.path("matches"), schema)
    log = AppendTable(spark, job.path("log"), "line string", "text")

    def write_lines(batch_df: DataFrame, epoch: int) -> None:
        previous_metadata = table.notes(epoch - 1) or {"total": 0, "last_batch": None}
        if not table.has(epoch):
            with cached(batch_df):
                last_batch = last_batch_id(batch_df, previous_metadata["last_batch"])
                lines_df, total = build_match_log_lines(
                    batch_df, target, previous_metadata["total"]
                )
                table.append(
                    lines_df, epoch, {"total": total, "last_batch": last_batch}
                )
        num_added = table.notes(epoch)["total"] - previous_metadata["total"]
        row_index = col("match_no") - previous_metadata["total"] - 1
        log.append(
            sort_by_row_number(
                table.read_epoch(epoch),
                row_index,
                num_added,
                num_added // LINES_PER_FILE + 1,
            ),
            epoch,
        )

    matches_df = filter_equal(sentences, "sentence", target).select(
        "batch_id", "sentence_id"
    )
    return Running(
        [job.start_in_order(matches_df, write_lines, max_pending)], table.read
    )


def start_match_rate_alerts(
    job: Job, sentences: DataFrame, target: str = TARGET_SENTENCE
) -> Running:
    """Maintain hourly match rates per source in the ``rates`` table. Late rows update their event-time hour."""
    job.pin(sentences.sparkSession, target=target)
    return job.publish(
        hourly_match_rates(sentences, target), "rates", ["source_name", "hour_start"]
    )


def start_source_totals(
    job: Job, sentences: DataFrame, target: str = TARGET_SENTENCE
) -> Running:
    """Maintain running totals per source in the ``totals`` table."""
    job.pin(sentences.sparkSession, target=target)
    return job.publish(source_totals(sentences, target), "totals", ["source_name"])
