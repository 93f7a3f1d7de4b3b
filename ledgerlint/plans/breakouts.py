"""Forecast-measure checks on the stored rollup: node breakouts and subtotals.

A parent's node-breakout row holds a copy of each child's sixteen forecast
measures; level-1 breakout rows of one breakout group must add up to the node's
grand total. Both comparisons join on the child (or node), period and revenue type,
never on the parent alone, so the catch-all parent's many rows spread evenly over
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import NODEID, live
from ..operators.reconcile import any_message, measure_messages, unpivot_differences
from ..sources.parquet import tables_of
from ..sources.schemas import MEASURES
from ..operators.graph import descendant_leaves
from .common import Tables, grand_totals, live_edges, node_breakout_parents, node_breakouts
from .hierarchy import ANCESTOR_WALKS_SQL

KEYS = ["fdim_date_id", "revenue_type"]


def _breakout_child_pairs(t: Tables) -> DataFrame:
    """Each live node breakout paired with each live grand total of its child, period
    and revenue type; breakout measures are prefixed ``b_``, the child's ``c_``."""
    b = node_breakouts(t, "node_id", *KEYS, *MEASURES)
    b = b.select(F.col("node_id"), F.col("child").alias("child_node_id"), *KEYS,
                 *[F.col(m).alias("b_" + m) for m in MEASURES])
    c = grand_totals(t, "node_id", *KEYS, *MEASURES)
    c = c.select(F.col("node_id").alias("c_node_id"), F.col("fdim_date_id").alias("c_fdim_date_id"),
                 F.col("revenue_type").alias("c_revenue_type"),
                 *[F.col(m).alias("c_" + m) for m in MEASURES])
    return b.join(c, (b["child_node_id"] == c["c_node_id"]) & (b["fdim_date_id"] == c["c_fdim_date_id"])
                  & (b["revenue_type"] == c["c_revenue_type"]), "inner")


def forecast_node_breakout_check(t: Tables) -> DataFrame:
    """Breakout rows whose copy of a child's measures differs from the child's grand total.

    Each measure column holds ``'<breakout> != <child>'`` or ''. Sorted by revenue
    type, period, parent and child node.
    """
    pairs = _breakout_child_pairs(t)
    out = pairs.select("revenue_type", "fdim_date_id", "node_id", "child_node_id",
                       *measure_messages(MEASURES, "b_", "c_"))
    return (out.where(any_message(MEASURES))
            .orderBy(F.asc_nulls_last("revenue_type"), F.asc_nulls_last("fdim_date_id"),
                     F.asc_nulls_last("node_id"), F.asc_nulls_last("child_node_id")))


def forecast_node_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_node_breakout_check(tables_of(spark, data_dir))


def forecast_node_breakout_deltas_check(t: Tables) -> DataFrame:
    """Long form of :func:`forecast_node_breakout_check`: one row per differing measure."""
    pairs = _breakout_child_pairs(t)
    long = unpivot_differences(pairs, ["node_id", "child_node_id", "fdim_date_id", "revenue_type"],
                               MEASURES, "b_", "c_", "breakout_value", "child_value")
    return long.withColumn("delta", F.col("child_value") - F.col("breakout_value"))


def forecast_node_breakout_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_node_breakout_deltas_check(tables_of(spark, data_dir))


def forecast_node_breakout_missing_check(t: Tables) -> DataFrame:
    """Child grand totals with no node-breakout row at a parent configured for them."""
    children = grand_totals(t, "node_id", *KEYS).distinct()
    parents = node_breakout_parents(t).distinct()
    expected = children.join(parents, children["node_id"] == parents["child"], "inner").select(
        "node_id", *KEYS, F.col("parent").alias("parent_node_id"))
    held = node_breakouts(t, "node_id", *KEYS).select(
        F.col("child").alias("node_id"), *KEYS, F.col("node_id").alias("parent_node_id")).distinct()
    return expected.join(held, ["node_id", *KEYS, "parent_node_id"], "left_anti")


def forecast_node_breakout_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_node_breakout_missing_check(tables_of(spark, data_dir))


def _subtotal_pairs(t: Tables) -> DataFrame:
    """Summed level-1 parts per (node, period, revenue type, breakout group) beside each
    grand total of that key; sums are prefixed ``p_``, the grand total's ``g_``."""
    parts = t["forecast_totals"].where(
        live() & (F.col("breakout_indc") == 1) & (F.col("breakout_group") != 0))
    sums = parts.groupBy("node_id", *KEYS, "breakout_group").agg(
        *[F.sum(m).alias("p_" + m) for m in MEASURES])
    g = grand_totals(t, "node_id", *KEYS, *MEASURES)
    g = g.select(F.col("node_id").alias("g_node_id"), F.col("fdim_date_id").alias("g_fdim_date_id"),
                 F.col("revenue_type").alias("g_revenue_type"),
                 *[F.col(m).alias("g_" + m) for m in MEASURES])
    return sums.join(g, (sums["node_id"] == g["g_node_id"]) & (sums["fdim_date_id"] == g["g_fdim_date_id"])
                     & (sums["revenue_type"] == g["g_revenue_type"]), "inner")


def forecast_subtotal_check(t: Tables) -> DataFrame:
    """Keys whose level-1 breakout rows of some breakout group do not add up to the grand total."""
    long = unpivot_differences(_subtotal_pairs(t), ["node_id", "fdim_date_id", "revenue_type"],
                               MEASURES, "p_", "g_", "parts_sum", "grand_total")
    return long.select("node_id", "fdim_date_id", "revenue_type").distinct()


def forecast_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_subtotal_check(tables_of(spark, data_dir))


def forecast_subtotal_deltas_check(t: Tables) -> DataFrame:
    """Per failing breakout group and measure: the parts' sum, the grand total and the gap."""
    pairs = _subtotal_pairs(t)
    long = unpivot_differences(pairs, ["node_id", "fdim_date_id", "revenue_type", "breakout_group"],
                               MEASURES, "p_", "g_", "parts_sum", "grand_total")
    return long.withColumn("delta", F.col("grand_total") - F.col("parts_sum"))


def forecast_subtotal_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_subtotal_deltas_check(tables_of(spark, data_dir))


def totals_breakout_config_mismatch_check(t: Tables) -> DataFrame:
    """Parents holding node-breakout rows at a level their configuration does not expect,
    or that are unknown (no live node row). Rows are counted per (node, level) first."""
    ft = t["forecast_totals"].where(
        live() & (F.col("breakout_group") == 1)
        & ((F.col("breakout_1_key") == NODEID) | (F.col("breakout_2_key") == NODEID)))
    level = F.when(F.col("breakout_1_key") == NODEID, 1).otherwise(2)
    rows = ft.groupBy("node_id", level.alias("level")).agg(F.count(F.lit(1)).alias("breakout_rows"))
    nodes = (t["forecast_nodes"].where(live())
             .groupBy(F.col("id").alias("n_id"))
             .agg(F.max((F.col("default_breakout_1") == NODEID).cast("int")).alias("expects_1"),
                  F.max((F.col("default_breakout_2") == NODEID).cast("int")).alias("expects_2")))
    j = rows.join(nodes, rows["node_id"] == nodes["n_id"], "left")
    expects = F.when(F.col("level") == 1, F.col("expects_1")).otherwise(F.col("expects_2"))
    problem = (F.when(F.col("n_id").isNull(), "unknown_node")
               .when(F.coalesce(expects, F.lit(0)) != 1, "unexpected_level"))
    return (j.select("node_id", F.col("level").cast("int").alias("level"), problem.alias("problem"),
                     "breakout_rows")
            .where(F.col("problem").isNotNull()))


def totals_breakout_config_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_breakout_config_mismatch_check(tables_of(spark, data_dir))


def forecast_rollup_all_levels_check(t: Tables) -> DataFrame:
    """Every ancestor's grand-total forecast measures against the summed grand totals of
    all leaf nodes beneath it, across all hierarchy levels: one row per ancestor, period,
    revenue type and measure whose stored value differs from its leaves' sum.

    The sixteen measures travel side by side through the leaf join and the per-ancestor
    sums (one row per key, combined map-side, so the catch-all node costs one partial row
    per task) and are unpivoted only for the final comparison. A measure that is NULL on
    every grand-total row of a key is not compared; NULL leaf values add nothing.
    """
    edges = live_edges(t)
    leaves_of = descendant_leaves(edges)  # (node, leaf), each leaf once per ancestor
    keys = ["fdim_date_id", "revenue_type"]
    totals = (grand_totals(t).groupBy("node_id", *keys)
              .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    leaf_totals = totals.withColumnRenamed("node_id", "leaf")
    sums = (leaves_of.join(leaf_totals, "leaf", "inner").groupBy("node", *keys)
            .agg(*[F.sum(m).alias("l_" + m) for m in MEASURES]))
    parents = edges.select(F.col("parent").alias("node")).distinct()
    stored = totals.join(parents, totals["node_id"] == parents["node"], "left_semi")
    j = stored.join(sums, (stored["node_id"] == sums["node"]) & (stored["fdim_date_id"] == sums["fdim_date_id"])
                    & (stored["revenue_type"] == sums["revenue_type"]), "left")
    j = j.select(stored["node_id"], stored["fdim_date_id"], stored["revenue_type"],
                 *[stored[m].alias("s_" + m) for m in MEASURES],
                 *[F.coalesce(sums["l_" + m], F.lit(0)).cast("decimal(28,0)").alias("l_" + m) for m in MEASURES])
    long = unpivot_differences(j, ["node_id", *keys], MEASURES, "s_", "l_", "stored", "leaves_sum")
    leaf_counts = leaves_of.groupBy("node").agg(F.count(F.lit(1)).alias("leaves"))
    out = long.join(leaf_counts, long["node_id"] == leaf_counts["node"], "left")
    return out.select("node_id", *keys, "measure", F.col("stored").cast("decimal(28,0)").alias("stored"),
                      F.col("leaves_sum").cast("decimal(28,0)").alias("leaves_sum"),
                      (F.col("leaves_sum") - F.col("stored")).cast("decimal(29,0)").alias("delta"),
                      F.coalesce(F.col("leaves"), F.lit(0)).cast("bigint").alias("leaves"))


def forecast_rollup_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_rollup_all_levels_check(tables_of(spark, data_dir))


_MEASURE_LIST = ", ".join(MEASURES)

_BREAKOUTS_SQL = f"""
  select rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id, revenue_type,
         rtrim(case when breakout_indc = 1 then breakout_1_value else breakout_2_value end) as child,
         {_MEASURE_LIST}
  from forecast_totals
  where deleted = 0 and breakout_group = 1 and (
    (breakout_indc = 1 and breakout_1_key = 'NODEID'
       and (breakout_2_key = 'TOTAL' or breakout_2_key is null)
       and (breakout_3_key = 'TOTAL' or breakout_3_key is null))
    or (breakout_indc = 2 and breakout_2_key = 'NODEID'
       and (breakout_3_key = 'TOTAL' or breakout_3_key is null)))
"""

_GRAND_SQL = f"""
  select rtrim(id) as id, rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id,
         revenue_type, budget_amount, target_amount, {_MEASURE_LIST}
  from forecast_totals
  where deleted = 0 and breakout_1_key = 'TOTAL' and breakout_2_key = 'TOTAL'
    and breakout_3_key = 'TOTAL'
"""

# Reference SQL (DuckDB, raw tables as views) for the breakout and subtotal checks.
FORECAST_NODE_BREAKOUT_SQL = f"""
with b as ({_BREAKOUTS_SQL}), c as ({_GRAND_SQL}),
m as (
  select b.revenue_type, b.fdim_date_id, b.node_id, b.child as child_node_id,
  {", ".join(f"case when b.{m} != c.{m} then cast(b.{m} as varchar) || ' != ' || cast(c.{m} as varchar) else '' end as {m}" for m in MEASURES)}
  from b join c on c.node_id = b.child and c.fdim_date_id = b.fdim_date_id
    and c.revenue_type = b.revenue_type)
select * from m where {" or ".join(f"{m} != ''" for m in MEASURES)}
"""

FORECAST_NODE_BREAKOUT_DELTAS_SQL = f"""
with b as ({_BREAKOUTS_SQL}), c as ({_GRAND_SQL}),
p as (select b.node_id, b.child as child_node_id, b.fdim_date_id, b.revenue_type,
        {", ".join(f"b.{m} as b_{m}, c.{m} as c_{m}" for m in MEASURES)}
      from b join c on c.node_id = b.child and c.fdim_date_id = b.fdim_date_id
        and c.revenue_type = b.revenue_type)
{" union all ".join(f"select node_id, child_node_id, fdim_date_id, revenue_type, '{m}' as measure, b_{m} as breakout_value, c_{m} as child_value, c_{m} - b_{m} as delta from p where b_{m} != c_{m}" for m in MEASURES)}
"""

FORECAST_NODE_BREAKOUT_MISSING_SQL = f"""
with b as ({_BREAKOUTS_SQL}), c as ({_GRAND_SQL}),
par as (
  select rtrim(dom.domain_value) as child, rtrim(dom.node_id) as parent
  from node_domain dom join forecast_nodes fn on rtrim(fn.id) = rtrim(dom.node_id)
  where dom.deleted = 0 and fn.deleted = 0
    and (fn.default_breakout_1 = 'NODEID' or fn.default_breakout_2 = 'NODEID'))
select distinct c.node_id, c.fdim_date_id, c.revenue_type, par.parent as parent_node_id
from c join par on par.child = c.node_id
where not exists (select 1 from b where b.node_id = par.parent and b.child = c.node_id
                  and b.fdim_date_id = c.fdim_date_id and b.revenue_type = c.revenue_type)
"""

_SUBTOTAL_PAIRS_SQL = f"""
  with s as (
    select rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id, revenue_type,
           breakout_group, {", ".join(f"sum({m}) as p_{m}" for m in MEASURES)}
    from forecast_totals where deleted = 0 and breakout_indc = 1 and breakout_group != 0
    group by all),
  g as ({_GRAND_SQL})
  select s.*, {", ".join(f"g.{m} as g_{m}" for m in MEASURES)}
  from s join g on g.node_id = s.node_id and g.fdim_date_id = s.fdim_date_id
    and g.revenue_type = s.revenue_type
"""

FORECAST_SUBTOTAL_SQL = f"""
with p as ({_SUBTOTAL_PAIRS_SQL})
select distinct node_id, fdim_date_id, revenue_type from p
where {" or ".join(f"p_{m} != g_{m}" for m in MEASURES)}
"""

FORECAST_SUBTOTAL_DELTAS_SQL = f"""
with p as ({_SUBTOTAL_PAIRS_SQL})
{" union all ".join(f"select node_id, fdim_date_id, revenue_type, breakout_group, '{m}' as measure, p_{m} as parts_sum, g_{m} as grand_total, g_{m} - p_{m} as delta from p where p_{m} != g_{m}" for m in MEASURES)}
"""

TOTALS_BREAKOUT_CONFIG_MISMATCH_SQL = """
with r as (
  select rtrim(node_id) as node_id,
         case when breakout_1_key = 'NODEID' then 1 else 2 end as level, count(*) as breakout_rows
  from forecast_totals
  where deleted = 0 and breakout_group = 1
    and (breakout_1_key = 'NODEID' or breakout_2_key = 'NODEID')
  group by all),
n as (
  select rtrim(id) as id, max(case when default_breakout_1 = 'NODEID' then 1 else 0 end) as e1,
         max(case when default_breakout_2 = 'NODEID' then 1 else 0 end) as e2
  from forecast_nodes where deleted = 0 group by all)
select r.node_id, r.level,
  case when n.id is null then 'unknown_node' else 'unexpected_level' end as problem, r.breakout_rows
from r left join n on n.id = r.node_id
where n.id is null or (r.level = 1 and n.e1 != 1) or (r.level = 2 and n.e2 != 1)
"""


FORECAST_ROLLUP_ALL_LEVELS_SQL = f"""
{ANCESTOR_WALKS_SQL},
nodes as (select parent as node from e union select child from e),
leaves as (select node from nodes where node not in (select parent from e)),
below as (select distinct w.ancestor as node, w.node as leaf from w join leaves l on l.node = w.node),
g as (select rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id, revenue_type, measure,
             sum(value) as value
      from (unpivot (select * from forecast_totals
                     where deleted = 0 and breakout_1_key = 'TOTAL' and breakout_2_key = 'TOTAL'
                       and breakout_3_key = 'TOTAL')
            on {_MEASURE_LIST} into name measure value value)
      group by all),
sums as (select b.node, g.fdim_date_id, g.revenue_type, g.measure, sum(g.value) as leaves_sum
         from below b join g on g.node_id = b.leaf group by all),
counts as (select node, count(*) as leaves from below group by node),
stored as (select * from g where node_id in (select parent from e))
select s.node_id, s.fdim_date_id, s.revenue_type, s.measure, s.value as stored,
       coalesce(x.leaves_sum, 0) as leaves_sum, coalesce(x.leaves_sum, 0) - s.value as delta,
       coalesce(c.leaves, 0) as leaves
from stored s
left join sums x on x.node = s.node_id and x.fdim_date_id = s.fdim_date_id
  and x.revenue_type = s.revenue_type and x.measure = s.measure
left join counts c on c.node = s.node_id
where coalesce(x.leaves_sum, 0) <> s.value
"""
