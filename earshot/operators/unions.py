"""Compute the cardinalities of many unions of follower lists without shuffling each follower once per union.

Followers are hash-partitioned by name. Each partition receives its slice of every list once, along with the IDs
of the unions that reference the list. Partitions hold disjoint sets of followers, so their counts can be summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.functions.lists import list_length
from earshot.operators.python_tasks import list_entries, group_start_indices
from earshot.session import get_parallelism
from earshot.storage.scratch import materialize, observe_metrics

# Target number of union-to-follower paths per task, which uses roughly 100 MB.
PATHS_PER_PARTITION = 3_000_000
# Memory cost of one follower name, measured in paths.
_NAME_WEIGHT = 3


def compute_union_sizes(terms_df: DataFrame, followers_df: DataFrame) -> DataFrame:
    """Count, per ``share`` ID, the distinct ``people`` who follow an included account and no ``excluded`` account.

    ``terms_df`` has the columns ``share``, ``tweeter`` and ``excluded``; ``followers_df`` has each tweeter's distinct
    ``followers``. ``exposures`` is the total length of the included lists. Shares with no exposures are omitted.
    """
    share = col("share")
    excluded = col("excluded")
    accounts_df = terms_df.groupBy("tweeter").agg(
        sort_array(collect_list(when(~excluded, share))).alias("adds_to"),
        collect_list(when(excluded, share)).alias("excluded_from"),
    )
    non_empty_df = followers_df.select("tweeter", "followers").filter(
        list_length("followers") > 0
    )
    accounts_df = accounts_df.join(non_empty_df.hint("merge"), "tweeter").drop(
        "tweeter"
    )
    accounts_df, observation = observe_metrics(
        accounts_df,
        paths=F.sum(list_length("followers") * (size("adds_to") + _NAME_WEIGHT)),
    )
    accounts_df = materialize(accounts_df)
    num_partitions = max(
        get_parallelism(terms_df.sparkSession),
        math.ceil((observation.get["paths"] or 0) / PATHS_PER_PARTITION),
    )
    partitioned_df = (
        _partition_followers(accounts_df, num_partitions)
        .repartitionById(num_partitions, "part")
        .drop("part")
    )
    partial_counts_df = partitioned_df.mapInArrow(
        _count_partition, "share bigint, people bigint, exposures bigint"
    )
    return partial_counts_df.groupBy("share").agg(
        F.sum("people").alias("people"), F.sum("exposures").alias("exposures")
    )


def _partition_followers(accounts_df: DataFrame, num_partitions: int) -> DataFrame:
    """Split each account's ``followers`` by hash, returning one row per account and non-empty partition (``part``)."""
    hashed_followers = transform(
        "followers",
        lambda name: struct(
            pmod(xxhash64(name), lit(num_partitions)).cast("int").alias("part"),
            name.alias("name"),
        ),
    )
    sorted_followers = col("placed")
    starts = col("starts")
    partition_boundaries = F.filter(
        sequence(lit(0), size(sorted_followers) - 1),
        lambda i: ~sorted_followers[i]["part"].eqNullSafe(
            get(sorted_followers, i - 1)["part"]
        ),
    )
    slices = transform(
        starts,
        lambda start, i: struct(
            sorted_followers[start]["part"].alias("part"),
            F.slice(
                sorted_followers,
                start + 1,
                coalesce(get(starts, i + 1), size(sorted_followers)) - start,
            ).alias("piece"),
        ),
    )
    sliced_df = accounts_df.withColumn(
        "placed", sort_array(hashed_followers)
    ).withColumn("starts", partition_boundaries)
    sliced_df = sliced_df.select("adds_to", "excluded_from", inline_outer(slices))
    return sliced_df.withColumn("followers", col("piece.name")).drop("piece")


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    accounts = pa.Table.from_batches(batches)
    follower_names, account_indices = list_entries(accounts["followers"])
    follower_codes = follower_names.dictionary_encode().indices.to_numpy()
    num_followers = int(follower_codes.max()) + 1
    list_lengths = np.bincount(account_indices, minlength=len(accounts))

    # Encode each path as one integer, share ID * num_followers + follower code, so sorting makes duplicates adjacent.
    inclusion_shares, included_accounts = list_entries(accounts["adds_to"])
    if not len(inclusion_shares):
        return
    path_counts = list_lengths[included_accounts]
    paths = np.repeat(
        np.cumsum(list_lengths)[included_accounts] - np.cumsum(path_counts), path_counts
    )
    paths += np.arange(len(paths))
    paths[:] = follower_codes[paths]
    paths += np.repeat(
        inclusion_shares.to_numpy().astype(np.int64) * num_followers, path_counts
    )
    paths.sort()
    exposures = np.diff(group_start_indices(paths // num_followers), append=len(paths))
    share_ids, share_followers = np.divmod(
        paths[group_start_indices(paths)], num_followers
    )
    share_starts = group_start_indices(share_ids)

    exclusion_shares, excluded_accounts = list_entries(accounts["excluded_from"])
    sort_order = np.argsort(exclusion_shares.to_numpy())
    exclusion_shares = np.append(exclusion_shares.to_numpy()[sort_order], -1)
    excluded_accounts = excluded_accounts[sort_order]
    edge_keys = np.sort(account_indices * num_followers + follower_codes)
    keep_mask = np.ones(len(share_ids), bool)
    # Check each follower against the share's excluded accounts one at a time, stopping at the first match.
    pending_indices = np.flatnonzero(np.isin(share_ids, exclusion_shares))
    cursors = np.searchsorted(exclusion_shares[:-1], share_ids[pending_indices])
    while len(pending_indices):
        probe_keys = (
            excluded_accounts[cursors] * num_followers
            + share_followers[pending_indices]
        )
        is_match = (
            edge_keys.take(np.searchsorted(edge_keys, probe_keys), mode="clip")
            == probe_keys
        )
        keep_mask[pending_indices[is_match]] = False
        still_pending = ~is_match & (
            exclusion_shares[cursors + 1] == exclusion_shares[cursors]
        )
        pending_indices = pending_indices[still_pending]
        cursors = cursors[still_pending] + 1
    distinct_counts = np.add.reduceat(keep_mask, share_starts, dtype=np.int64)
    yield pa.record_batch(
        {
            "share": share_ids[share_starts],
            "people": distinct_counts,
            "exposures": exposures,
        }
    )
