"""User-defined aggregations with a map-side combine before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from earshot.operators.python_tasks import (
    make_group_key_fn,
    map_partitions,
    iter_sorted_groups,
)

# A task flushes its partial aggregates once it has buffered this many groups.
MAX_OPEN_GROUPS = 200_000


@dataclass(frozen=True)
class Combiner:
    """A user-defined aggregation whose accumulators are tuples matching the ``fields`` schema.

    ``init`` creates an accumulator from one row's input columns. ``combine`` merges two accumulators without
    mutating them, and must be associative and commutative. ``zero`` is the identity element.
    """

    fields: str
    init: Callable[..., tuple]
    combine: Callable[[tuple, tuple], tuple]
    zero: tuple

    def result_schema(self, df: DataFrame, keys: Sequence[str]) -> StructType:
        return StructType(
            [*(df.schema[key] for key in keys), *StructType.fromDDL(self.fields)]
        )

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], input_cols: Sequence[str]
    ) -> DataFrame:
        """Aggregate to one row per non-empty group. A global aggregation (no keys) always returns one row."""
        partials = self.partials(df, keys, input_cols)
        if not keys:
            partials = partials.union(
                df.sparkSession.createDataFrame([self.zero], partials.schema)
            )
        return self.merge(partials, keys)

    def partials(
        self, df: DataFrame, keys: Sequence[str], input_cols: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate within each partition, so that even a hot key emits only one row per flush."""
        num_keys = len(keys)
        init = self.init
        combine = self.combine
        zero = self.zero
        key_fn = make_group_key_fn(df.select(*keys).schema)

        def combine_partition(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
            groups: dict[Hashable, list[tuple]] = {}
            for row in partition_rows:
                group = groups.get(group_key := key_fn(row)) or groups.setdefault(
                    group_key, [row[:num_keys], zero]
                )
                group[1] = combine(group[1], init(*row[num_keys:]))
                if len(groups) >= MAX_OPEN_GROUPS:
                    yield from ((*key, *value) for key, value in groups.values())
                    groups = {}
            yield from ((*key, *value) for key, value in groups.values())

        return map_partitions(
            df.select(*keys, *input_cols),
            combine_partition,
            self.result_schema(df, keys),
        )

    def merge(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial aggregates or previous results into one row per group."""
        num_keys = len(keys)
        key_schema = partials.select(*keys).schema
        combine = self.combine

        def merge_sorted_groups(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, group in iter_sorted_groups(partition_rows, key_schema):
                yield *key, *reduce(combine, (row[num_keys:] for row in group))

        shuffled_df = (
            partials.repartition(*keys).sortWithinPartitions(*keys)
            if keys
            else partials.repartition(1)
        )
        return map_partitions(shuffled_df, merge_sorted_groups, partials.schema)
