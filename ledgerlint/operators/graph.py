"""Hierarchy operators over an edge DataFrame (parent, child): closure, levels, leaves.

The closure is computed breadth-first and semi-naively: each round joins only the
pairs found in the previous round with the edges and anti-joins what is already
known, so every pair is produced at its shortest distance and the loop stops after
as many rounds as the longest shortest path (cycles included). Every round's new
rows are checkpointed once to the session's checkpoint folder, which cuts the
lineage and survives the loss of an executor; what is known so far is the union of
those round outputs, so no row is written twice. The driver only learns whether a
round found anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _materialize(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ancestor_closure(edges: DataFrame, parent: str = "parent", child: str = "child") -> DataFrame:
    """(node, ancestor, distance) for every ancestor reaching node along one or more edges.

    ``distance`` is the fewest edges of such a path; a node on a cycle is its own
    ancestor. ``edges`` should be distinct.
    """
    e = edges.select(F.col(parent).alias("_p"), F.col(child).alias("_c"))
    frontier = _materialize(e.select(F.col("_c").alias("node"), F.col("_p").alias("ancestor"),
                                     F.lit(1).alias("distance")).distinct())
    rounds = [frontier]
    distance = 1
    while True:
        known = _union_all(rounds)
        step = (frontier.join(e, frontier["node"] == e["_p"], "inner")
                .select(e["_c"].alias("node"), frontier["ancestor"]).distinct())
        new = step.join(known.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        new = _materialize(new.withColumn("distance", F.lit(distance + 1)))
        if new.isEmpty():
            return known
        rounds.append(new)
        frontier = new
        distance += 1


def cyclic_part(edges: DataFrame, parent: str = "parent", child: str = "child") -> DataFrame:
    """The ``edges`` that lie on cycles or on paths between cycles, as (parent, child).

    Edges from nodes without parents and to nodes without children lie on no cycle. They are
    removed until none is left, so of a hierarchy without cycles nothing remains.
    """
    left = _materialize(edges.select(F.col(parent).alias("parent"), F.col(child).alias("child")).distinct())
    size = left.count()
    while size:
        children, parents = left.select(F.col("child").alias("parent")), left.select(F.col("parent").alias("child"))
        left = _materialize(left.join(children, "parent", "left_semi").join(parents, "child", "left_semi")
                            .select("parent", "child"))
        before, size = size, left.count()
        if size == before:
            break
    return left


def descendant_leaves(edges: DataFrame, parent: str = "parent", child: str = "child") -> DataFrame:
    """(node, leaf) for every leaf (a node that is no edge's parent) below node."""
    closure = ancestor_closure(edges, parent, child)
    parents = edges.select(F.col(parent).alias("node")).distinct()
    leaves = closure.join(parents, "node", "left_anti")
    return leaves.select(F.col("ancestor").alias("node"), F.col("node").alias("leaf"))


def levels_from_roots(edges: DataFrame, parent: str = "parent", child: str = "child") -> DataFrame:
    """(node_id, level, is_leaf) for every node of the edges.

    Roots are parents that are never children (level 0); a node's level is the fewest
    edges from any root, NULL when only cycles lead to it.
    """
    e = edges.select(F.col(parent).alias("_p"), F.col(child).alias("_c"))
    nodes = (e.select(F.col("_p").alias("node_id"))
             .union(e.select(F.col("_c").alias("node_id"))).distinct())
    children = e.select(F.col("_c").alias("node_id")).distinct()
    parents = e.select(F.col("_p").alias("node_id")).distinct()
    roots = nodes.join(children, "node_id", "left_anti")
    frontier = _materialize(roots.withColumn("level", F.lit(0)))
    rounds = [frontier]
    level = 0
    while True:
        known = _union_all(rounds)
        step = (frontier.join(e, frontier["node_id"] == e["_p"], "inner")
                .select(e["_c"].alias("node_id")).distinct())
        new = step.join(known.select("node_id"), "node_id", "left_anti")
        new = _materialize(new.withColumn("level", F.lit(level + 1)))
        if new.isEmpty():
            break
        rounds.append(new)
        frontier = new
        level += 1
    leaf = F.col("p.node_id").isNull()
    return (nodes.alias("n").join(known.alias("k"), "node_id", "left")
            .join(parents.alias("p"), F.col("n.node_id") == F.col("p.node_id"), "left")
            .select(F.col("n.node_id").alias("node_id"), F.col("k.level").cast("int").alias("level"),
                    leaf.alias("is_leaf")))
