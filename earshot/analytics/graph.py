"""Follower graph analytics: PageRank, connected components and community detection."""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, when, xxhash64

from earshot.functions.lists import list_length
from earshot.operators.audience import follower_edges, follower_sets
from earshot.operators.components import add_reverse_edges, connected_components
from earshot.operators.joins import lookup_join
from earshot.operators.links import PartitionedEdges
from earshot.operators.neighbourhoods import Columns, TiledGraph
from earshot.operators.python_tasks import group_start_indices
from earshot.storage.scratch import checkpoint, materialize, observe_metrics

# Number of initial label propagation passes in which every account may move, which grows groups fastest.
SYNCHRONOUS_PASSES = 4
# Label propagation has converged when a later pass improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.01


def accounts(tweeter_followers: DataFrame) -> DataFrame:
    """Return every distinct ``account`` that appears as a tweeter or a follower."""
    followers = follower_edges(tweeter_followers).select("follower")
    return (
        tweeter_followers.select(col("tweeter").alias("account"))
        .union(followers)
        .distinct()
    )


def follows(tweeter_followers: DataFrame) -> DataFrame:
    """Return directed edges from follower (``source``) to followed account (``target``), excluding self-loops."""
    edges = follower_edges(tweeter_followers).filter(col("follower") != col("tweeter"))
    return edges.select(col("follower").alias("source"), col("tweeter").alias("target"))


def compute_pagerank(
    tweeter_followers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank ``score``, propagated from followers to the accounts they follow.

    A score is a uniform ``base`` plus the contributions from incoming edges. The base normalizes the scores
    to sum to 1, which also accounts for dangling nodes. Contributions are stored in units of the base, so the
    expensive stage generates the same code in every iteration and is compiled only once.
    """
    vertices, vertex_metrics = observe_metrics(
        accounts(tweeter_followers), accounts=F.count("*")
    )
    vertices = checkpoint(vertices)
    num_vertices = max(vertex_metrics.get["accounts"], 1)

    base = 1 / num_vertices
    received = vertices.withColumn("received", lit(0.0))
    scaled_score = 1 + coalesce("received", lit(0.0))
    contrib_sum = F.sum(damping * scaled_score / col("degree"))
    edges = PartitionedEdges.from_edges(follows(tweeter_followers))
    for _ in range(iterations):
        contribs = (
            edges.carry(received, "left")
            .groupBy(col("target").alias("account"))
            .agg(contrib_sum.alias("received"))
        )
        received, metrics = observe_metrics(contribs, passed_on=F.sum("received"))
        received = checkpoint(received)
        old_base = base
        base = (1 - base * (metrics.get["passed_on"] or 0.0)) / num_vertices
        received = received.withColumn("received", col("received") * (old_base / base))
    return vertices.join(received, "account", "left").select(
        "account", (scaled_score * base).alias("score")
    )


def components(tweeter_followers: DataFrame) -> DataFrame:
    """Return each account's connected ``component``, labelled by its minimum account name, and ``component_size``."""
    groups = connected_components(follows(tweeter_followers))
    members = accounts(tweeter_followers).join(
        groups.toDF("account", "group"), "account", "left"
    )
    return _name_groups(
        members.withColumn("group", coalesce("group", "account")), "component"
    )


def detect_communities(tweeter_followers: DataFrame) -> DataFrame:
    """Return each account's ``community``, labelled by its minimum account name, and ``community_size``."""
    labels = compute_community_labels(tweeter_followers)
    return _name_groups(
        with_community_label(accounts(tweeter_followers), "account", labels),
        "community",
    )


def compute_community_labels(
    tweeter_followers: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Compute community labels for use with ``with_community_label``.

    Uses modularity-based label propagation (Barber and Clark, 2009): each account moves to the group where its
    edge count most exceeds the count expected by chance, so hubs cannot collapse the graph into one group.
    Each pass also measures its starting modularity, and iteration stops when the gain falls below ``min_gain``.
    Accounts are identified by name hash; a collision would only put two accounts in the same group.
    """
    edges = (
        follows(tweeter_followers)
        .select(xxhash64("source"), xxhash64("target"))
        .toDF("source", "target")
    )
    estimated_edges = (
        tweeter_followers.agg(F.sum(list_length("followers"))).first()[0] or 0
    )
    graph = TiledGraph(add_reverse_edges(edges), expected_ends=2 * estimated_edges)
    degrees, degree_metrics = observe_metrics(graph.degrees(), ends=F.sum("degree"))
    labels = materialize(degrees).withColumn("group", col("account"))
    total_degree = degree_metrics.get["ends"] or 1
    previous_modularity = 0.0
    for step in count():
        new_labels, metrics = observe_metrics(
            _move_to_best_group(labels, graph, total_degree, step),
            surplus=F.sum("surplus"),
        )
        labels = materialize(new_labels.drop("surplus"))
        modularity = (metrics.get["surplus"] or 0.0) / total_degree
        if step > SYNCHRONOUS_PASSES and modularity - previous_modularity < min_gain:
            return labels
        previous_modularity = modularity


def with_community_label(rows: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """Add the ``group`` label for the account in column ``name``. Isolated accounts form singleton groups."""
    groups = labels.select(col("account").alias("_hash"), "group")
    labelled = lookup_join(rows.withColumn("_hash", xxhash64(name)), groups, "_hash")
    return labelled.select(*rows.columns, coalesce("group", "_hash").alias("group"))


def with_community_reach(
    membership: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Add ``community_reach`` and ``inside_share`` to each membership row.

    ``community_reach`` counts the distinct followers of all members. ``inside_share`` is the fraction of the
    members' follower edges that originate within the community.
    """
    membership = materialize(membership)
    assignments = membership.select("account", "community")
    follower_lists = lookup_join(
        follower_sets(tweeter_followers),
        assignments.toDF("tweeter", "community"),
        "tweeter",
    )
    edges = follower_lists.select("community", explode("followers").alias("follower"))
    edge_counts = lookup_join(
        edges.groupBy("community", "follower").count(),
        assignments.toDF("follower", "home"),
        "follower",
    )
    internal_edge_count = F.sum(
        when(col("home") == col("community"), col("count")).otherwise(0)
    )
    reach = edge_counts.groupBy("community").agg(
        F.count("*").alias("community_reach"),
        (internal_edge_count / F.sum("count")).alias("inside_share"),
    )
    joined = lookup_join(membership, reach, "community").fillna(
        0, ["community_reach", "inside_share"]
    )
    return joined.select(*membership.columns, "community_reach", "inside_share")


def _move_to_best_group(
    labels: DataFrame, links: TiledGraph, link_ends: int, step: int
) -> DataFrame:
    """Return each account's next ``group`` and its ``surplus`` (actual minus expected edges) in its current group."""
    members = lookup_join(
        labels, labels.groupBy("group").agg(F.sum("degree").alias("volume")), "group"
    )
    # After the synchronous passes, freeze a different quarter of the accounts each pass to prevent label oscillation.
    may_move = lit(step < SYNCHRONOUS_PASSES) | (
        pmod(xxhash64(lit(str(step)), "account"), lit(4)) > 0
    )
    return links.update(
        members.withColumn("may_move", may_move),
        ["group", "volume"],
        partial(_select_best_groups, link_ends),
        "account bigint, degree bigint, group bigint, surplus double",
    )


def _select_best_groups(
    link_ends: int, own: Columns, viewers: np.ndarray, seen: Columns
) -> Columns:
    """Compute ``_move_to_best_group`` for one block of accounts. Each account also votes for its current group."""
    account_idx = np.append(viewers, np.arange(len(own["group"])))
    groups = np.append(seen["group"], own["group"])
    order = np.lexsort((groups, account_idx))
    candidate_starts = group_start_indices(account_idx[order], groups[order])
    votes = np.diff(candidate_starts, append=len(order))
    volumes = np.minimum.reduceat(
        np.append(seen["volume"], own["volume"] - own["degree"])[order],
        candidate_starts,
    )
    account_idx = account_idx[order[candidate_starts]]
    groups = groups[order[candidate_starts]]
    # Worth less than one vote and dependent only on the group, so neighbours break ties the same way.
    tie_breaker = 0.9 * (groups % 2**40) / 2**40
    surplus = votes - own["degree"][account_idx] * (volumes / link_ends)
    is_current = groups == own["group"][account_idx]
    scores = np.where(
        is_current | own["may_move"][account_idx], surplus + tie_breaker, -np.inf
    )
    best_idx = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, group_start_indices(account_idx))[account_idx]
    )
    new_groups = groups[best_idx[group_start_indices(account_idx[best_idx])]]
    return {
        "account": own["account"],
        "degree": own["degree"],
        "group": new_groups,
        "surplus": surplus[is_current] - 1,
    }


def _name_groups(members: DataFrame, kind: str) -> DataFrame:
    members = materialize(members)
    group_stats = members.groupBy("group").agg(
        F.min("account").alias(kind), F.count("*").alias(f"{kind}_size")
    )
    return lookup_join(members, group_stats, "group").drop("group")
