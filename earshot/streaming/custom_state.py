"""Streaming jobs that apply a user-defined combiner or processor.

The output table also serves as the state store. Each micro-batch reads and upserts only the rows for its
keys, so state is transferred to Python in Arrow batches instead of key by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.extensions.combiners import Combiner
from earshot.extensions.processors import Processor
from earshot.sources.tables import MAX_PENDING
from earshot.storage.scratch import cached, materialize
from earshot.storage.state_table import StateTable
from earshot.streaming.job import Job, Running, last_batch_id


def start_combiner(
    job: Job,
    stream_df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    combiner: Combiner,
) -> Running:
    """Maintain the running aggregate for each group in the ``values`` table."""
    schema = combiner.result_schema(stream_df, keys)
    table = StateTable(
        stream_df.sparkSession, job.path("values"), schema, keys, bucketed=bool(keys)
    )

    def combine_batch(batch_df: DataFrame, epoch: int) -> None:
        if table.has_reached(epoch):
            return
        partials_df = combiner.partials(batch_df, keys, input_cols)
        if table.versions():
            partials_df = materialize(partials_df)
            partials_df = partials_df.unionByName(
                table.read(matching=partials_df.select(*keys) if keys else None)
            )
        table.upsert(combiner.merge(partials_df, keys), epoch)
        table.tidy()

    return Running(
        [
            job.start(
                stream_df.select(*dict.fromkeys([*keys, *input_cols])), combine_batch
            )
        ],
        table.read,
    )


def start_processor(
    job: Job,
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    input_cols: Sequence[str],
    processor: Processor,
    max_pending: int = MAX_PENDING,
) -> Running:
    """Maintain the state and output for each key in the ``states`` table.

    ``df`` must deliver complete batches in ``batch_id`` order. Rows within a batch are ordered by ``order_cols``.
    """
    table = StateTable(
        df.sparkSession,
        job.path("states"),
        processor.result_schema(df, keys),
        keys,
        bucketed=True,
    )
    order_cols = ["batch_id", *order_cols]

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        if table.has_reached(epoch):
            return
        with cached(batch_df):
            metadata = {
                "last_batch": last_batch_id(batch_df, table.notes().get("last_batch"))
            }
            previous_state_df = table.read(matching=batch_df.select(*keys))
            table.upsert(
                processor.process(
                    batch_df, keys, order_cols, input_cols, previous_state_df
                ),
                epoch,
                metadata,
            )
        table.tidy()

    query = job.start_in_order(
        df.select(*dict.fromkeys([*keys, *order_cols, *input_cols])),
        process_batch,
        max_pending,
    )
    return Running([query], lambda: table.read().drop("state"))
