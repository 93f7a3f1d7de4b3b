"""Repairing stored budgets: totals rows are corrected from the budget detail they summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import breakout_child, is_grand_total, live, node_breakout
from ..session import new_work_dir
from ..sources.parquet import read_raw, tables_of
from .common import Tables, budget_detail


def right_budgets(t: Tables) -> DataFrame:
    """(about, period, kind, right_budget): the summed budget detail of every node, live calendar
    row and revenue type. Sums that are NULL are left out, so stored budgets stay there."""
    sums = (budget_detail(t).groupBy("node_id", "year", "quarter", "revenue_type")
            .agg(F.sum("amount").alias("right_budget")).where("right_budget is not null"))
    periods = t["fdim_date"].where(live()).select(
        F.col("id").alias("period"), F.col("cal_year").alias("year"), F.col("cal_quarter").alias("quarter")).distinct()
    return sums.join(F.broadcast(periods), ["year", "quarter"]).select(
        F.col("node_id").alias("about"), "period", F.col("revenue_type").alias("kind"), "right_budget")


def with_right_budgets(totals: DataFrame, t: Tables) -> DataFrame:
    """Every row of ``totals`` (as stored) with the child node it is about, if it is a node
    breakout, and its right budget, if budget detail gives one."""
    child = F.when(~F.coalesce(is_grand_total(), F.lit(False)) & node_breakout(), F.rtrim(breakout_child()))
    about = F.when(live() & is_grand_total(), F.rtrim("node_id")).when(live() & node_breakout(), child)
    rows = totals.withColumns({"child_node_id": child, "_about": about})
    right = right_budgets(t)
    return rows.join(right, (F.col("_about") == right["about"]) & (F.rtrim("fdim_date_id") == right["period"])
                     & (F.col("revenue_type") == right["kind"]), "left").drop("_about", "about", "period", "kind")


def repair_budget_totals(totals: DataFrame, t: Tables, path: str) -> DataFrame:
    """Write ``totals`` to ``path`` with corrected budgets, all else unchanged, and return one row
    per id that needed a correction. A second repair of the written table changes nothing."""
    found = with_right_budgets(totals, t)
    wrong = F.col("right_budget").isNotNull() & ~F.col("budget_amount").eqNullSafe(F.col("right_budget"))
    budget = F.when(wrong, F.col("right_budget")).otherwise(F.col("budget_amount"))
    stored_type = totals.schema["budget_amount"].dataType
    (found.withColumn("budget_amount", budget.cast(stored_type)).select(*totals.columns)
     .write.parquet(path))
    return found.where(wrong).select(
        F.rtrim("id").alias("id"), F.rtrim("node_id").alias("node_id"), "child_node_id",
        F.rtrim("fdim_date_id").alias("fdim_date_id"), "revenue_type", F.col("budget_amount").alias("stored_budget"),
        F.col("right_budget").cast("decimal(28,0)").alias("right_budget")).distinct()


def budget_totals_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored budgets into a new totals table; list the rows that changed."""
    path = f"{new_work_dir(spark, 'repaired')}/forecast_totals.parquet"
    return repair_budget_totals(read_raw(spark, data_dir, "forecast_totals"), tables_of(spark, data_dir), path)
