"""User-defined stateful processors that consume each key's rows in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from earshot.operators.ordering import RUN_COLUMN, sort_into_runs
from earshot.operators.python_tasks import map_partitions, iter_sorted_groups


@dataclass(frozen=True)
class Processor:
    """A per-key state machine. States and outputs are tuples matching the declared schemas.

    Starting from ``initial``, ``step(state, *inputs)`` returns the updated state for each row.
    ``output(state)`` returns the output values for a state.

    ``join(earlier, later)`` is optional. It merges the states of two consecutive segments of rows, each
    computed from ``initial``, which lets multiple tasks process a hot key in parallel. Without it, all rows for
    a key stream through a single task, although they are never all held in memory at once.
    """

    state_fields: str
    output_fields: str
    initial: tuple
    step: Callable[..., tuple]
    output: Callable[[tuple], tuple]
    join: Callable[[tuple, tuple], tuple] | None = None

    def result_schema(self, df: DataFrame, keys: Sequence[str]) -> StructType:
        """Return the result schema: the key columns, the output fields and a ``state`` struct."""
        fields = [
            *(df.schema[key] for key in keys),
            *StructType.fromDDL(self.output_fields),
        ]
        return StructType(fields).add("state", StructType.fromDDL(self.state_fields))

    def process(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        input_cols: Sequence[str],
        previous: DataFrame | None = None,
    ) -> DataFrame:
        """Process ``df`` and return one row per key, resuming from the ``previous`` result if given."""
        merge_states = self.join
        if merge_states is None:
            return self._fold(df, keys, order_cols, input_cols, previous)
        # Fold each key's partial states as if they were input rows, using ``self.join`` as the step function.
        partial_states = self._stretches(df, keys, order_cols, input_cols)
        merger = replace(
            self, step=lambda state, *next_state: merge_states(state, next_state)
        )
        return merger._fold(
            partial_states,
            keys,
            [RUN_COLUMN],
            partial_states.columns[len(keys) + 1 :],
            previous,
        )

    def _fold(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        input_cols: Sequence[str],
        previous: DataFrame | None,
    ) -> DataFrame:
        """Apply ``step`` to each key's rows in order. Any saved state sorts first and seeds the fold."""
        schema = self.result_schema(df, keys)
        null_state = lit(None).cast(schema["state"].dataType).alias("_saved")
        input_df = df.select(
            *dict.fromkeys([*keys, *order_cols, *input_cols]), null_state
        )
        if previous is not None:
            state_df = previous.select(*keys, col("state").alias("_saved"))
            input_df = input_df.unionByName(state_df, allowMissingColumns=True)
        input_df = input_df.repartition(*keys).sortWithinPartitions(
            *keys, isnull("_saved"), *order_cols
        )
        num_keys = len(keys)
        initial = self.initial
        step = self.step
        output = self.output

        def fold_by_key(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, group in iter_sorted_groups(partition_rows, schema[:num_keys]):
                state = initial
                for row in group:
                    saved_state, *values = row[num_keys:]
                    state = (
                        tuple(saved_state.values())
                        if saved_state
                        else step(state, *values)
                    )
                yield *key, *output(state), tuple(state)

        return map_partitions(
            input_df.select(*keys, "_saved", *input_cols), fold_by_key, schema
        )

    def _stretches(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        input_cols: Sequence[str],
    ) -> DataFrame:
        """Split ``df`` into evenly sized sorted runs and compute a partial state from ``initial`` per key and run."""
        runs = sort_into_runs(
            df.select(*dict.fromkeys([*keys, *order_cols, *input_cols])),
            [*keys, *order_cols],
        )
        schema = StructType([runs.schema[name] for name in (*keys, RUN_COLUMN)])
        for field in StructType.fromDDL(self.state_fields):
            schema.add(f"_state_{field.name}", field.dataType)
        num_group_cols = len(keys) + 1
        initial = self.initial
        step = self.step

        def fold_segments(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
            for segment_key, group in iter_sorted_groups(
                partition_rows, schema[:num_group_cols]
            ):
                state = initial
                for row in group:
                    state = step(state, *row[num_group_cols:])
                yield *segment_key, *state

        return map_partitions(
            runs.select(*keys, RUN_COLUMN, *input_cols), fold_segments, schema
        )
