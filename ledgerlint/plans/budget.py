"""Budget checks: stored grand-total budgets against budget detail and the node hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import diff_delta_text, differs, is_grand_total, live, marker
from ..operators.graph import descendant_leaves
from .hierarchy import ANCESTOR_WALKS_SQL
from ..operators.reconcile import missing_groups, reconcile_aggregate
from ..sources.parquet import tables_of
from .common import (Tables, budget_detail, grand_totals, live_edges, live_periods,
                     node_breakout_parents, node_breakouts)


def _totals_with_period(t: Tables) -> DataFrame:
    """Live grand totals matched to the (year, quarter) of their live calendar row."""
    g = grand_totals(t, "node_id", "revenue_type", "fdim_date_id", "budget_amount")
    p = live_periods(t)
    return (g.join(p, g["fdim_date_id"] == p["period_id"], "inner")
            .select(F.col("node_id").alias("t_node_id"), F.col("revenue_type").alias("t_revenue_type"),
                    F.col("cal_year").alias("t_year"), F.col("cal_quarter").alias("t_quarter"),
                    F.col("budget_amount").alias("stored")))


def budget_overall_check(t: Tables) -> DataFrame:
    """Re-sum primary budget detail per node, year, quarter and revenue type and report
    every stored grand-total budget of that node, quarter and revenue type that differs.

    A group without a stored total is not reported here (see
    :func:`budget_overall_missing_totals_check`); NULL on either side is no difference.
    """
    keys = ["node_id", "year", "quarter", "revenue_type"]
    pairs = reconcile_aggregate(
        budget_detail(t), _totals_with_period(t), keys, "amount",
        on=[("node_id", "t_node_id"), ("revenue_type", "t_revenue_type"),
            ("year", "t_year"), ("quarter", "t_quarter")],
        stored_measure="stored", computed="computed")
    return pairs.select(
        marker("node_id").alias("node_id"),
        diff_delta_text("computed", "stored", F.col("computed") - F.col("stored")).alias("budget_amount"),
        marker("year").alias("year"), marker("quarter").alias("quarter"),
        marker("revenue_type").alias("revenue_type"))


def budget_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_overall_check(tables_of(spark, data_dir))


def budget_overall_missing_totals_check(t: Tables) -> DataFrame:
    """Primary budget groups with a non-zero sum that have no live grand total at all."""
    keys = ["node_id", "year", "quarter", "revenue_type"]
    groups = (budget_detail(t).groupBy(*keys).agg(F.sum("amount").alias("budget_amount"))
              .where(F.col("budget_amount").isNotNull() & (F.col("budget_amount") != 0)))
    stored = _totals_with_period(t).select(
        F.col("t_node_id").alias("node_id"), F.col("t_year").alias("year"),
        F.col("t_quarter").alias("quarter"), F.col("t_revenue_type").alias("revenue_type"))
    return missing_groups(groups, stored, keys).select(*keys, "budget_amount")


def budget_overall_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_overall_missing_totals_check(tables_of(spark, data_dir))


def _children_with_parent_counts(t: Tables, per_parent: bool) -> DataFrame:
    """Child grand totals with a non-NULL budget, joined to their qualifying parents.

    Qualifying hierarchy rows are first counted per child (or per child and parent),
    so a parent with very many children, or repeated edges, add no join rows; the
    count re-multiplies the reported rows at the end.
    """
    children = grand_totals(t, "node_id", "fdim_date_id", "revenue_type", "budget_amount").where(
        F.col("budget_amount").isNotNull())
    parents = node_breakout_parents(t)
    group = ["child", "parent"] if per_parent else ["child"]
    counts = parents.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    return children.join(counts, children["node_id"] == counts["child"], "inner").drop("child")


def budget_node_check(t: Tables) -> DataFrame:
    """Child grand-total budgets that differ from, or are missing in, the node breakouts.

    As in the stored rollup's own convention, a child is matched with every breakout
    of its node, period and revenue type whatever parent holds it; each qualifying
    hierarchy row of the child repeats the comparison. Ordered by revenue type,
    period and node, NULLs last.
    """
    c = _children_with_parent_counts(t, per_parent=False)
    b = node_breakouts(t, "fdim_date_id", "revenue_type", "budget_amount", "node_id").where(
        F.col("budget_amount").isNotNull())
    b = b.select(F.col("child").alias("b_child"), F.col("fdim_date_id").alias("b_fdim_date_id"),
                 F.col("revenue_type").alias("b_revenue_type"),
                 F.col("budget_amount").alias("b_budget"), F.col("node_id").alias("b_node_id"))
    j = c.join(b, (c["node_id"] == b["b_child"]) & (c["fdim_date_id"] == b["b_fdim_date_id"])
               & (c["revenue_type"] == b["b_revenue_type"]), "left")
    bad = j.where((F.col("b_node_id").isNull() & (F.col("budget_amount") != 0))
                  | (F.col("b_budget") != F.col("budget_amount")))
    message = F.when(F.col("b_budget") != F.col("budget_amount"),
                     diff_delta_text("b_budget", "budget_amount",
                                     F.col("budget_amount") - F.col("b_budget"))).otherwise("")
    out = bad.select("revenue_type", "fdim_date_id", "node_id", message.alias("budget_amount"),
                     F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return (out.drop("_copy")
            .orderBy(F.asc_nulls_last("revenue_type"), F.asc_nulls_last("fdim_date_id"),
                     F.asc_nulls_last("node_id")))


def budget_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_node_check(tables_of(spark, data_dir))


def budget_node_per_parent_check(t: Tables) -> DataFrame:
    """Like :func:`budget_node_check`, but each child is compared only with the breakout
    held by the same parent, so one parent's row cannot hide another's gap."""
    c = _children_with_parent_counts(t, per_parent=True)
    b = node_breakouts(t, "fdim_date_id", "revenue_type", "budget_amount", "node_id").where(
        F.col("budget_amount").isNotNull())
    b = b.select(F.col("child").alias("b_child"), F.col("fdim_date_id").alias("b_fdim_date_id"),
                 F.col("revenue_type").alias("b_revenue_type"),
                 F.col("budget_amount").alias("breakout_budget"), F.col("node_id").alias("b_parent"))
    j = c.join(b, (c["node_id"] == b["b_child"]) & (c["fdim_date_id"] == b["b_fdim_date_id"])
               & (c["revenue_type"] == b["b_revenue_type"]) & (c["parent"] == b["b_parent"]), "left")
    bad = j.where((F.col("b_parent").isNull() & (F.col("budget_amount") != 0))
                  | (F.col("breakout_budget") != F.col("budget_amount")))
    out = bad.select("revenue_type", "fdim_date_id", "node_id",
                     F.col("parent").alias("parent_node_id"),
                     F.col("budget_amount").alias("child_budget"), "breakout_budget",
                     F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return out.drop("_copy")


def budget_node_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_node_per_parent_check(tables_of(spark, data_dir))


def budget_quarter_rollup_check(t: Tables) -> DataFrame:
    """Primary budget detail summed by (year, quarter, revenue type), by year, and overall."""
    d = budget_detail(t)
    return (d.groupingSets([["year", "quarter", "revenue_type"], ["year"], []],
                           "year", "quarter", "revenue_type")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"))
            .select("year", "quarter", "revenue_type", "amount", "entries"))


def budget_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_quarter_rollup_check(tables_of(spark, data_dir))


def budget_target_gap_check(t: Tables) -> DataFrame:
    """Stored budget against stored target on every live grand-total row (one per id)."""
    g = (grand_totals(t, "id", "node_id", "fdim_date_id", "revenue_type", "budget_amount",
                      "target_amount")
         .where(F.col("budget_amount").isNotNull() & F.col("target_amount").isNotNull())
         .dropDuplicates(["id"]))
    gap = F.col("budget_amount") - F.col("target_amount")
    pct = F.when(F.col("target_amount") != 0,
                 gap.cast("double") / F.col("target_amount").cast("double") * 100.0)
    return g.select("id", "node_id", "fdim_date_id", "revenue_type", "budget_amount",
                    "target_amount", gap.alias("gap"), pct.alias("gap_pct"))


def budget_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_target_gap_check(tables_of(spark, data_dir))


def budget_rollup_all_levels_check(t: Tables) -> DataFrame:
    """Every ancestor's grand-total budget against the summed budgets of all leaves below it.

    Descendant leaves come from the transitive closure of the live hierarchy (each
    leaf once however many paths reach it); sums are per period and revenue type.
    """
    edges = live_edges(t)
    leaves_of = descendant_leaves(edges)  # (node, leaf)
    budgets = (t["forecast_totals"].where(live() & is_grand_total() & F.col("budget_amount").isNotNull())
               .groupBy("node_id", "fdim_date_id", "revenue_type")
               .agg(F.sum("budget_amount").alias("budget")))
    leaf_budget = budgets.select(F.col("node_id").alias("leaf"), "fdim_date_id", "revenue_type",
                                 F.col("budget").alias("leaf_budget"))
    sums = (leaves_of.join(leaf_budget, "leaf", "inner")
            .groupBy("node", "fdim_date_id", "revenue_type")
            .agg(F.sum("leaf_budget").alias("leaves_sum")))
    leaf_counts = leaves_of.groupBy("node").agg(F.count(F.lit(1)).alias("leaves"))
    parents = edges.select(F.col("parent").alias("node")).distinct()
    stored = budgets.join(parents, budgets["node_id"] == parents["node"], "left_semi")
    j = (stored.join(sums, (stored["node_id"] == sums["node"])
                     & (stored["fdim_date_id"] == sums["fdim_date_id"])
                     & (stored["revenue_type"] == sums["revenue_type"]), "left")
         .select(stored["node_id"], stored["fdim_date_id"], stored["revenue_type"],
                 stored["budget"].alias("stored"),
                 F.coalesce(sums["leaves_sum"], F.lit(0)).cast("decimal(28,0)").alias("leaves_sum")))
    j = j.join(leaf_counts, j["node_id"] == leaf_counts["node"], "left").drop("node")
    return (j.where(differs("stored", "leaves_sum"))
            .select("node_id", "fdim_date_id", "revenue_type", "stored", "leaves_sum",
                    (F.col("leaves_sum") - F.col("stored")).cast("decimal(29,0)").alias("delta"),
                    F.coalesce(F.col("leaves"), F.lit(0)).cast("bigint").alias("leaves")))


def budget_rollup_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_rollup_all_levels_check(tables_of(spark, data_dir))


# Reference SQL (DuckDB, over the raw tables registered under their names) stating
# what the budget checks return; the tests compare the Spark results with it.
BUDGET_DETAIL_SQL = """
  select rtrim(a.node_id) as node_id, f.year, f.quarter, f.revenue_type, f.amount
  from (select *, unnest(budget_assignments) as a from financials where deleted = 0) f
  where a.deleted = 0 and a.primary_assignment = 1
"""

BUDGET_OVERALL_SQL = f"""
with detail as ({BUDGET_DETAIL_SQL}),
sums as (select node_id, year, quarter, revenue_type, sum(amount) as s
         from detail group by all),
tot as (select rtrim(t.node_id) as node_id, t.revenue_type, d.cal_year, d.cal_quarter,
               t.budget_amount
        from forecast_totals t join fdim_date d on rtrim(d.id) = rtrim(t.fdim_date_id)
        where t.deleted = 0 and d.deleted = 0 and t.breakout_1_key = 'TOTAL'
          and t.breakout_2_key = 'TOTAL' and t.breakout_3_key = 'TOTAL')
select '* ' || s.node_id as node_id,
       cast(s.s as varchar) || ' != ' || cast(t.budget_amount as varchar) || ' ... '
         || cast(s.s - t.budget_amount as varchar) as budget_amount,
       '* ' || cast(s.year as varchar) as year, '* ' || cast(s.quarter as varchar) as quarter,
       '* ' || s.revenue_type as revenue_type
from sums s join tot t on s.node_id = t.node_id and s.revenue_type = t.revenue_type
  and s.year = t.cal_year and s.quarter = t.cal_quarter
where s.s != t.budget_amount
"""

BUDGET_OVERALL_MISSING_TOTALS_SQL = f"""
with detail as ({BUDGET_DETAIL_SQL}),
sums as (select node_id, year, quarter, revenue_type, sum(amount) as budget_amount
         from detail group by all)
select * from sums s
where s.budget_amount is not null and s.budget_amount != 0 and not exists (
  select 1 from forecast_totals t join fdim_date d on rtrim(d.id) = rtrim(t.fdim_date_id)
  where t.deleted = 0 and d.deleted = 0 and t.breakout_1_key = 'TOTAL'
    and t.breakout_2_key = 'TOTAL' and t.breakout_3_key = 'TOTAL'
    and rtrim(t.node_id) = s.node_id and t.revenue_type = s.revenue_type
    and d.cal_year = s.year and d.cal_quarter = s.quarter)
"""

_BREAKOUT_SQL = """
  select rtrim(node_id) as node_id, fdim_date_id, revenue_type, budget_amount,
         rtrim(case when breakout_indc = 1 then breakout_1_value else breakout_2_value end) as child
  from forecast_totals
  where deleted = 0 and budget_amount is not null and breakout_group = 1 and (
    (breakout_indc = 1 and breakout_1_key = 'NODEID'
       and (breakout_2_key = 'TOTAL' or breakout_2_key is null)
       and (breakout_3_key = 'TOTAL' or breakout_3_key is null))
    or (breakout_indc = 2 and breakout_2_key = 'NODEID'
       and (breakout_3_key = 'TOTAL' or breakout_3_key is null)))
"""

_CHILD_PARENTS_SQL = """
  select rtrim(t.node_id) as node_id, rtrim(t.fdim_date_id) as fdim_date_id, t.revenue_type,
         t.budget_amount, rtrim(dom.node_id) as parent
  from forecast_totals t
  join node_domain dom on rtrim(dom.domain_value) = rtrim(t.node_id) and dom.deleted = 0
  join forecast_nodes fn on rtrim(fn.id) = rtrim(dom.node_id) and fn.deleted = 0
    and (fn.default_breakout_1 = 'NODEID' or fn.default_breakout_2 = 'NODEID')
  where t.deleted = 0 and t.breakout_1_key = 'TOTAL' and t.breakout_2_key = 'TOTAL'
    and t.breakout_3_key = 'TOTAL' and t.budget_amount is not null
"""

BUDGET_NODE_SQL = f"""
with b as ({_BREAKOUT_SQL}), c as ({_CHILD_PARENTS_SQL})
select c.revenue_type, c.fdim_date_id, c.node_id,
  case when b.budget_amount != c.budget_amount then
    cast(b.budget_amount as varchar) || ' != ' || cast(c.budget_amount as varchar) || ' ... '
    || cast(c.budget_amount - b.budget_amount as varchar) else '' end as budget_amount
from c left join b on c.node_id = rtrim(b.child) and rtrim(b.fdim_date_id) = c.fdim_date_id
  and b.revenue_type = c.revenue_type
where (b.node_id is null and c.budget_amount != 0) or b.budget_amount != c.budget_amount
"""

BUDGET_NODE_PER_PARENT_SQL = f"""
with b as ({_BREAKOUT_SQL}), c as ({_CHILD_PARENTS_SQL})
select c.revenue_type, c.fdim_date_id, c.node_id, c.parent as parent_node_id,
       c.budget_amount as child_budget, b.budget_amount as breakout_budget
from c left join b on c.node_id = rtrim(b.child) and rtrim(b.fdim_date_id) = c.fdim_date_id
  and b.revenue_type = c.revenue_type and b.node_id = c.parent
where (b.node_id is null and c.budget_amount != 0) or b.budget_amount != c.budget_amount
"""

BUDGET_QUARTER_ROLLUP_SQL = f"""
with detail as ({BUDGET_DETAIL_SQL})
select year, quarter, revenue_type, sum(amount) as amount, count(*) as entries
from detail group by grouping sets ((year, quarter, revenue_type), (year), ())
"""

BUDGET_TARGET_GAP_SQL = """
select distinct rtrim(id) as id, rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id,
  revenue_type, budget_amount, target_amount, budget_amount - target_amount as gap,
  case when target_amount != 0 then
    cast(budget_amount - target_amount as double) / cast(target_amount as double) * 100 end as gap_pct
from forecast_totals
where deleted = 0 and breakout_1_key = 'TOTAL' and breakout_2_key = 'TOTAL'
  and breakout_3_key = 'TOTAL' and budget_amount is not null and target_amount is not null
"""


BUDGET_ROLLUP_ALL_LEVELS_SQL = f"""
{ANCESTOR_WALKS_SQL},
nodes as (select parent as node from e union select child from e),
leaves as (select node from nodes where node not in (select parent from e)),
below as (select distinct w.ancestor as node, w.node as leaf from w join leaves l on l.node = w.node),
g as (select rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id, revenue_type,
             sum(budget_amount) as budget
      from forecast_totals
      where deleted = 0 and breakout_1_key = 'TOTAL' and breakout_2_key = 'TOTAL'
        and breakout_3_key = 'TOTAL' and budget_amount is not null
      group by all),
sums as (select b.node, g.fdim_date_id, g.revenue_type, sum(g.budget) as leaves_sum
         from below b join g on g.node_id = b.leaf group by all),
counts as (select node, count(*) as leaves from below group by node),
stored as (select * from g where node_id in (select parent from e))
select s.node_id, s.fdim_date_id, s.revenue_type, s.budget as stored,
       coalesce(x.leaves_sum, 0) as leaves_sum, coalesce(x.leaves_sum, 0) - s.budget as delta,
       coalesce(c.leaves, 0) as leaves
from stored s
left join sums x on x.node = s.node_id and x.fdim_date_id = s.fdim_date_id and x.revenue_type = s.revenue_type
left join counts c on c.node = s.node_id
where coalesce(x.leaves_sum, 0) <> s.budget
"""
