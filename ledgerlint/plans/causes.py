"""Why a stored budget differs from its detail: single budget rows that account for the whole difference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import differs
from ..sources.parquet import tables_of
from .common import Tables, grand_totals, live_periods

GROUP = ["node_id", "year", "quarter", "revenue_type"]


def budget_parts(t: Tables) -> DataFrame:
    """One row per budget group and financials id with an entry there: its ``amount``, its ``part`` of
    the group's sum and the ``surplus`` that repeated rows add to it. Entries that do not count, because
    they or their row are deleted or they are not primary, give a part of NULL."""
    rows = t["financials"].groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct("year", "quarter", "revenue_type", "amount", "deleted", "budget_assignments")).alias("row"))
    entries = rows.select("id", "copies", "row.*", F.explode("row.budget_assignments").alias("entry"))
    counts = (F.col("deleted") == 0) & (F.col("entry.deleted") == 0) & (F.col("entry.primary_assignment") == 1)
    once = F.sum(F.when(counts, F.col("amount")))
    return (entries.groupBy(F.col("entry.node_id").alias("node_id"), "year", "quarter", "revenue_type",
                            F.col("id").alias("financials_id"), "copies", "amount").agg(once.alias("once"))
            .withColumns({"part": F.col("once") * F.col("copies"), "surplus": F.col("once") * (F.col("copies") - 1)})
            .drop("once", "copies"))


def budget_gap_causes_check(t: Tables) -> DataFrame:
    """Every grand total whose stored budget differs from its detail, with each budget row that alone
    explains the whole gap (detail minus stored): ``repeated`` if its surplus copies do,
    ``not_in_stored`` if the total lacks it, ``only_in_stored`` if the total still holds it although it
    no longer counts. A total without such a row is listed once as ``unexplained``."""
    parts = budget_parts(t)
    sums = parts.groupBy(*GROUP).agg(F.sum("part").alias("computed"))
    periods = live_periods(t).select("period_id", F.col("cal_year").alias("year"), F.col("cal_quarter").alias("quarter"))
    totals = grand_totals(t, "id", "node_id", "fdim_date_id", "revenue_type", "budget_amount").dropDuplicates(["id"])
    totals = totals.join(periods, totals["fdim_date_id"] == periods["period_id"])
    gaps = (totals.join(sums, GROUP).where(differs("computed", "budget_amount"))
            .select(F.col("id").alias("totals_id"), *GROUP,
                    (F.col("computed") - F.col("budget_amount")).cast("decimal(29,0)").alias("gap")).distinct())
    cause = (F.when(F.col("surplus") == F.col("gap"), "repeated").when(F.col("part") == F.col("gap"), "not_in_stored")
             .when(F.coalesce("part", F.lit(0)).eqNullSafe(F.lit(0)) & (F.col("amount") == -F.col("gap")), "only_in_stored"))
    found = gaps.join(parts, GROUP).withColumn("cause", cause).where("cause is not null")
    return (gaps.join(found.select("totals_id", *GROUP, "financials_id", "cause"), ["totals_id", *GROUP], "left")
            .select("totals_id", *GROUP, "gap", "financials_id", F.coalesce("cause", F.lit("unexplained")).alias("cause")))


def budget_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single budget rows that explain differing stored budgets."""
    return budget_gap_causes_check(tables_of(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views).
BUDGET_GAP_CAUSES_SQL = """
with f as (
  select rtrim(id) as id, any_value(year) as year, any_value(quarter) as quarter, any_value(revenue_type) as revenue_type,
         any_value(amount)::hugeint as amount, any_value(deleted) as deleted, any_value(budget_assignments) as entries,
         count(*) as copies
  from financials group by 1),
e as (select id, year, quarter, revenue_type, amount, deleted, copies, unnest(entries) as a from f),
p as (
  select id, rtrim(a.node_id) as node_id, year, quarter, revenue_type, amount, copies,
         count_if(deleted = 0 and a.deleted = 0 and a.primary_assignment = 1) as n
  from e group by all),
s as (
  select node_id, year, quarter, revenue_type, sum(amount * n * copies) as computed
  from p where n > 0 group by all),
g as (
  select distinct rtrim(t.id) as totals_id, s.node_id, s.year, s.quarter, s.revenue_type,
         s.computed - t.budget_amount::hugeint as gap
  from forecast_totals t
  join fdim_date d on rtrim(d.id) = rtrim(t.fdim_date_id) and d.deleted = 0
  join s on s.node_id = rtrim(t.node_id) and s.revenue_type = t.revenue_type and s.year = d.cal_year and s.quarter = d.cal_quarter
  where t.deleted = 0 and t.breakout_1_key = 'TOTAL' and t.breakout_2_key = 'TOTAL' and t.breakout_3_key = 'TOTAL'
    and s.computed <> t.budget_amount)
select g.totals_id, g.node_id, g.year, g.quarter, g.revenue_type, g.gap, p.id as financials_id,
       case when p.id is null then 'unexplained' when p.amount * p.n * (p.copies - 1) = g.gap then 'repeated'
            when p.amount * p.n * p.copies = g.gap then 'not_in_stored' else 'only_in_stored' end as cause
from g left join p on p.node_id = g.node_id and p.year = g.year and p.quarter = g.quarter and p.revenue_type = g.revenue_type
  and (p.amount * p.n * (p.copies - 1) = g.gap or p.amount * p.n * p.copies = g.gap or (p.n = 0 and p.amount = -g.gap))
"""
