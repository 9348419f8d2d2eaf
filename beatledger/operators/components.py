"""Connected components by iterative graph contraction, based on Boruvka's algorithm.

Each iteration attaches every node to its smallest neighbour, flattens the resulting trees by pointer
jumping, and contracts each tree to its root. Every tree merges with another within two iterations, and
each jump divides a tree's depth by four, so the number of steps is logarithmic in the chain length.

All steps are aggregations and equi-joins, so a high-degree node or a giant component is never
collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.sources.scratch import materialise, materialise_with_metrics

_HOPS_PER_JUMP = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by the smallest reachable node.

    ``links`` is an edge list with two node columns of any orderable type. Isolated nodes, usually the vast
    majority, are neither processed nor returned.
    """
    edges, has_edges = _distinct_edges(links)
    roots = edges.toDF("node", "root").limit(0)
    while has_edges:
        trees = _compress_paths(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        roots = _follow_pointers(roots, "root", trees).unionByName(trees)
        edges, has_edges = _distinct_edges(
            _follow_pointers(_follow_pointers(edges, "high", trees), "low", trees)
        )
    members = roots.union(roots.select("root", "root").distinct())
    return materialise(members.toDF("node", "component"))


def _distinct_edges(links: DataFrame) -> tuple[DataFrame, bool]:
    """Return the deduplicated undirected edges without self-loops, and whether any remain."""
    edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    materialised, metrics = materialise_with_metrics(
        edges.filter("high != low").distinct(), any=F.count("*") > 0
    )
    return materialised, metrics["any"]


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node in a forest directly at its root."""
    pointers = materialise(parents)
    changed = True
    while changed:
        updated = pointers
        for _ in range(_HOPS_PER_JUMP):
            updated = _follow_pointers(
                updated.withColumn("before", F.col("root")), "root", pointers
            )
        materialised, metrics = materialise_with_metrics(
            updated, moved=F.bool_or(F.col("before") != F.col("root"))
        )
        pointers = materialised.drop("before")
        changed = metrics["moved"]
    return pointers


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent in ``pointers``, if it has one."""
    lookup = pointers.selectExpr("node AS _from", "root AS _to")
    joined = df.join(lookup, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
