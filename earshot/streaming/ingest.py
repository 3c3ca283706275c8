"""Ingest raw queue messages into a sentence table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from earshot.functions.messages import (
    is_json_object,
    is_json_string_field,
    get_json_field_text,
)
from earshot.operators.redelivery import deduplicate_batch
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import cached
from earshot.streaming.job import Job, Running

# Target text size per output file. Downstream jobs incur micro-batch overhead every few files.
FILE_BYTES = 32 * 2**20
_ROW_BYTES = 24


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add a ``status`` column (ok, malformed, no_sentence or wrong_type) and, for valid payloads, the ``sentence``."""
    payload = col("payload")
    status = (
        when(~is_json_object(payload), "malformed")
        .when(col("sentence").isNull(), "no_sentence")
        .when(~is_json_string_field(payload, "sentence"), "wrong_type")
        .otherwise("ok")
    )
    return (
        messages_df.withColumn("sentence", get_json_field_text(payload, "sentence"))
        .withColumn("status", status)
        .withColumn("sentence", when(col("status") == "ok", col("sentence")))
    )


def start_queue_ingest(job: Job, queue_messages: DataFrame) -> Running:
    """Deduplicate messages, appending valid ones to the ``sentences`` table and the rest to ``quarantine``.

    The two tables also serve as the deduplication state. The word-count jobs can read
    ``sentences`` as their input stream.
    """
    spark = queue_messages.sparkSession
    sentences_table = AppendTable(
        spark,
        job.path("sentences"),
        "message_id bigint, batch_id bigint, sentence string",
    )
    quarantine_table = AppendTable(
        spark,
        job.path("quarantine"),
        "message_id bigint, batch_id bigint, payload string, status string",
    )

    def read_ingested(before_epoch: int | None = None) -> DataFrame:
        valid_df = sentences_table.read(before_epoch).withColumn("status", lit("ok"))
        ingested_df = valid_df.unionByName(
            quarantine_table.read(before_epoch), allowMissingColumns=True
        )
        return ingested_df.select("message_id", "status", "sentence")

    def ingest_batch(batch_df: DataFrame, epoch: int) -> None:
        with cached(
            validate_messages(
                deduplicate_batch(batch_df, read_ingested(epoch), ["message_id"])
            )
        ) as validated_df:
            sentences_table.append(
                _repartition_by_size(
                    validated_df.filter(col("status") == "ok"), "sentence"
                ),
                epoch,
            )
            quarantine_table.append(
                _repartition_by_size(
                    validated_df.filter(col("status") != "ok"), "payload"
                ),
                epoch,
            )

    return Running([job.start(queue_messages, ingest_batch)], read_ingested)


def _repartition_by_size(messages_df: DataFrame, text_col: str) -> DataFrame:
    """Repartition ``messages_df`` by estimated size, so the file count is independent of upstream parallelism."""
    total_bytes = messages_df.agg(
        F.sum(coalesce(octet_length(text_col), lit(0)) + _ROW_BYTES)
    ).first()[0]
    return messages_df.repartition(
        math.ceil((total_bytes or 1) / FILE_BYTES), "message_id"
    )
