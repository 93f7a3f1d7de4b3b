"""Checks and reports over the live node hierarchy (parent -> child edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import sorted_join
from ..operators.graph import ancestor_closure, cyclic_part, levels_from_roots
from ..sources.parquet import tables_of
from .common import Tables, live_edges


def hierarchy_ancestors_check(t: Tables) -> DataFrame:
    """Every (node, ancestor) pair of the live hierarchy with the fewest edges between them."""
    closure = ancestor_closure(live_edges(t))
    return closure.select(F.col("node").alias("node_id"), F.col("ancestor").alias("ancestor_id"),
                          F.col("distance").cast("int").alias("distance"))


def hierarchy_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_ancestors_check(tables_of(spark, data_dir))


def hierarchy_cycles_check(t: Tables) -> DataFrame:
    """Nodes that are their own ancestor, with the length of the smallest cycle through each.
    Ancestors are searched only among edges that can lie on a cycle."""
    closure = ancestor_closure(cyclic_part(live_edges(t)))
    return (closure.where(F.col("node") == F.col("ancestor"))
            .select(F.col("node").alias("node_id"), F.col("distance").cast("int").alias("cycle_length")))


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_cycles_check(tables_of(spark, data_dir))


def hierarchy_levels_check(t: Tables) -> DataFrame:
    """Each node's level (fewest edges from a root; NULL when only cycles reach it) and
    whether it is a leaf."""
    return levels_from_roots(live_edges(t))


def hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_levels_check(tables_of(spark, data_dir))


def node_multi_parent_children_check(t: Tables) -> DataFrame:
    """Children with two or more distinct live parents."""
    per_child = live_edges(t).groupBy(F.col("child").alias("node_id")).agg(
        F.count(F.lit(1)).alias("parents"), F.collect_list("parent").alias("_p"))
    return (per_child.where(F.col("parents") >= 2)
            .select("node_id", "parents", sorted_join(F.col("_p")).alias("parent_ids")))


def node_multi_parent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_multi_parent_children_check(tables_of(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views). Walks are bounded by the node count,
# which is enough for every shortest path.
_EDGES_SQL = """
  select distinct rtrim(node_id) as parent, rtrim(domain_value) as child
  from node_domain where deleted = 0
"""

ANCESTOR_WALKS_SQL = f"""
with recursive e as ({_EDGES_SQL}),
n as (select count(*) as k from (select parent as x from e union select child from e)),
w(node, ancestor, distance) as (
  select child, parent, 1 from e
  union
  select e.child, w.ancestor, w.distance + 1 from w join e on e.parent = w.node, n
  where w.distance < n.k)
"""

HIERARCHY_ANCESTORS_SQL = f"""
{ANCESTOR_WALKS_SQL}
select node as node_id, ancestor as ancestor_id, min(distance)::int as distance from w group by 1, 2
"""

HIERARCHY_CYCLES_SQL = f"""
{ANCESTOR_WALKS_SQL}
select node as node_id, min(distance)::int as cycle_length from w where node = ancestor group by 1
"""

NODE_MULTI_PARENT_CHILDREN_SQL = f"""
with e as ({_EDGES_SQL})
select child as node_id, count(*) as parents, string_agg(parent, ',' order by parent) as parent_ids
from e group by 1 having count(*) >= 2
"""

HIERARCHY_LEVELS_SQL = f"""
with recursive e as ({_EDGES_SQL}),
nodes as (select parent as node_id from e union select child from e),
roots as (select node_id from nodes where node_id not in (select child from e)),
n as (select count(*) as k from nodes),
w(node_id, level) as (
  select node_id, 0 from roots
  union
  select e.child, w.level + 1 from w join e on e.parent = w.node_id, n where w.level < n.k)
select nodes.node_id, (select min(level) from w where w.node_id = nodes.node_id)::int as level,
  nodes.node_id not in (select parent from e) as is_leaf
from nodes
"""
