"""Connected components of a graph given as an edge list with ``source`` and ``target`` columns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from earshot.operators.joins import lookup_join
from earshot.storage.scratch import materialize, observe_metrics, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` that has an edge, with its component's representative node as ``group``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its lowest-ranked
    neighbour, and the resulting graph is contracted again until no edges remain. The graph shrinks
    geometrically, so a chain of any length takes a logarithmic number of iterations.
    """
    with scratch_scope() as retain:
        mappings = []
        for iteration in count():
            representative = least(
                _node_priority("source", iteration),
                F.min(_node_priority("target", iteration)),
            )["node"]
            mappings.append(
                materialize(
                    add_reverse_edges(edges)
                    .groupBy("source")
                    .agg(representative)
                    .toDF("node", "group")
                )
            )
            edges, metrics = observe_metrics(
                _contract_edges(edges, mappings[-1]), edges=F.count("*")
            )
            edges = materialize(edges)
            if not metrics.get["edges"]:
                break

        components = mappings.pop()
        for mapping in reversed(mappings):
            components = lookup_join(
                mapping, components.toDF("group", "final"), "group"
            )
            components = components.select(
                "node", coalesce("final", "group").alias("group")
            )
        return retain(components)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse_edge)))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    ordered = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return ordered.filter(col("source") != col("target")).distinct()


def _node_priority(node_col: str, iteration: int) -> Column:
    """Rank nodes in natural order at first, then rehash every two iterations, as two suffice to collapse any star."""
    rank = xxhash64(lit(str(iteration // 2)), node_col) if iteration >= 2 else lit(0)
    return struct(rank.alias("rank"), col(node_col).alias("node"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for node_col in ("source", "target"):
        edges = (
            lookup_join(edges, mapping.toDF(node_col, "group"), node_col)
            .withColumn(node_col, col("group"))
            .drop("group")
        )
    return to_undirected(edges)
