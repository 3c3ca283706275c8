"""A block-partitioned undirected graph, for iterations in which every account reads its neighbours' values."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod

from earshot.operators.links import checkpoint_partitioned
from earshot.operators.python_tasks import list_entries, group_start_indices
from earshot.session import get_parallelism

# Target number of directed edges per block (about 100 MB). All edges from one account are in the same block.
ENDS_PER_BLOCK = 1_500_000

Columns = dict[str, np.ndarray]


class TiledGraph:
    """A graph whose accounts are partitioned into blocks, with the edges from one block to another stored as a *tile*.

    Edges are symmetric, so both blocks know which accounts a tile connects. An iteration therefore exchanges no
    edges or account IDs between blocks, only one array of values per tile, sorted by account.
    """

    def __init__(self, ends: DataFrame, expected_ends: int):
        """Build from symmetric edges with uniformly distributed bigint ``source`` and ``target``, dropping duplicates."""
        self._blocks = num_blocks = max(
            get_parallelism(ends.sparkSession),
            math.ceil(expected_ends / ENDS_PER_BLOCK),
        )
        partitioned = ends.withColumn("block", self._block_of("source")).repartition(
            num_blocks, "block"
        )
        tiles = partitioned.groupBy("block").applyInArrow(
            lambda block: _split_into_tiles(block, num_blocks),
            "block bigint, other bigint, accounts array<bigint>, degrees array<bigint>, neighbours array<int>",
        )
        self._tiles = checkpoint_partitioned(tiles, ["block"], num_blocks)

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of every ``account`` that has an edge."""
        tile_degrees = self._tiles.select(
            "block",
            inline(arrays_zip("accounts", "degrees")).alias("account", "degree"),
        )
        return (
            tile_degrees.groupBy("block", "account")
            .agg(F.sum("degree").alias("degree"))
            .drop("block")
        )

    def update(
        self,
        values: DataFrame,
        message_cols: Sequence[str],
        update_fn: Callable[[Columns, np.ndarray, Columns], Columns],
        output_schema: str,
    ) -> DataFrame:
        """Apply ``update_fn(local_values, source_indices, neighbour_values)`` per block, returning ``output_schema`` rows.

        ``values`` has one null-free row per ``account``, and ``local_values`` holds the block's rows. For each edge,
        ``source_indices`` has the account's index in those rows, and ``neighbour_values`` the neighbour's ``message_cols``.
        """
        value_cols = values.columns

        def send_messages(tiles: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("account")
            block_id = tiles["block"][0].as_py()
            accounts, tile_indices = list_entries(tiles["accounts"])
            positions = np.searchsorted(rows["account"].to_numpy(), accounts.to_numpy())
            tile_ends = np.cumsum(np.bincount(tile_indices))
            # The first message is addressed to the block itself and contains all of its values.
            messages = {
                "block": np.append(block_id, tiles["other"].to_numpy()),
                "sender": [-1] + [block_id] * len(tiles),
            }
            for name in value_cols:
                local_values = rows[name].to_numpy()
                payload, end_offsets = (
                    (np.append(local_values, local_values[positions]), tile_ends)
                    if name in message_cols
                    else (local_values, 0 * tile_ends)
                )
                messages[name] = pa.ListArray.from_arrays(
                    np.append([0, len(local_values)], len(local_values) + end_offsets),
                    payload,
                )
            return pa.table(messages)

        def receive_messages(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            tiles, messages = tiles.sort_by("other"), messages.sort_by("sender")
            local_values = {
                name: list_entries(messages[name][:1])[0].to_numpy(zero_copy_only=False)
                for name in value_cols
            }
            positions = np.searchsorted(
                local_values["account"], list_entries(tiles["accounts"])[0].to_numpy()
            )
            neighbours, tile_indices = list_entries(tiles["neighbours"])
            neighbour_values = {}
            for name in message_cols:
                payload, message_indices = list_entries(messages[name][1:])
                neighbour_values[name] = payload.to_numpy(zero_copy_only=False)[
                    group_start_indices(message_indices)[tile_indices]
                    + neighbours.to_numpy()
                ]
            return pa.table(
                update_fn(
                    local_values,
                    np.repeat(positions, list_entries(tiles["degrees"])[0].to_numpy()),
                    neighbour_values,
                )
            )

        payload_schema = ", ".join(
            f"`{field.name}` array<{field.dataType.simpleString()}>"
            for field in values.schema
        )
        values_by_block = values.withColumn("block", self._block_of("account")).groupBy(
            "block"
        )
        senders = self._tiles.select("block", "other", "accounts").groupBy("block")
        messages = senders.cogroup(values_by_block).applyInArrow(
            send_messages, f"block bigint, sender bigint, {payload_schema}"
        )
        return (
            self._tiles.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(receive_messages, output_schema)
        )

    def _block_of(self, account_col: str) -> Column:
        return pmod(col(account_col), lit(self._blocks))


def _split_into_tiles(ends: pa.Table, num_blocks: int) -> pa.Table:
    """Build one tile per ``other`` block: the adjacent ``accounts``, their in-tile ``degrees`` and their ``neighbours``.

    Neighbours are concatenated in account order, each encoded as an index into the accounts of the opposite tile.
    """
    sources, targets = ends["source"].to_numpy(), ends["target"].to_numpy()
    order = np.lexsort((targets, sources, targets % num_blocks))
    order = order[group_start_indices(sources[order], targets[order])]
    sources, targets = sources[order], targets[order]
    tile_starts = group_start_indices(targets % num_blocks)
    accounts, degrees = zip(
        *(
            np.unique(ids, return_counts=True)
            for ids in np.split(sources, tile_starts[1:])
        )
    )
    neighbours = [
        np.unique(ids, return_inverse=True)[1].astype(np.int32)
        for ids in np.split(targets, tile_starts[1:])
    ]
    tile_keys = {
        "block": sources[tile_starts] % num_blocks,
        "other": targets[tile_starts] % num_blocks,
    }
    return pa.table(
        {
            **tile_keys,
            "accounts": list(accounts),
            "degrees": list(degrees),
            "neighbours": neighbours,
        }
    )
