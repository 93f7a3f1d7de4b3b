"""Derived frames shared by several checks: budget detail, grand totals, breakouts, parents.

Each function takes already loaded (trimmed) tables and returns a lazy DataFrame, so
the optimizer sees one plan per check and prunes the columns each check needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import NODEID, breakout_child, is_grand_total, live, node_breakout
from ..sources.schemas import MEASURES

Tables = Mapping[str, DataFrame]


def budget_detail(t: Tables) -> DataFrame:
    """Live primary budget entries of live financials, each carrying its row's amount.

    One row per (financials row, entry): repeated financials rows count each time.
    """
    f = t["financials"].where(live())
    entries = f.select("year", "quarter", "revenue_type", "amount",
                       F.explode("budget_assignments").alias("a"))
    return (entries.where((F.col("a.deleted") == 0) & (F.col("a.primary_assignment") == 1))
            .select(F.col("a.node_id").alias("node_id"), "year", "quarter", "revenue_type",
                    "amount"))


def live_periods(t: Tables) -> DataFrame:
    """Live calendar rows; the calendar has a fixed size, so it is broadcast."""
    d = t["fdim_date"].where(live())
    return F.broadcast(d.select(F.col("id").alias("period_id"), F.col("cal_year"),
                                F.col("cal_quarter")))


def grand_totals(t: Tables, *columns: str) -> DataFrame:
    """Live totals rows whose three breakout keys are 'TOTAL'."""
    g = t["forecast_totals"].where(live() & is_grand_total())
    return g.select(*columns) if columns else g


def node_breakouts(t: Tables, *columns: str) -> DataFrame:
    """Live node-breakout rows (group 1, level 1 or 2) with their ``child`` node."""
    b = t["forecast_totals"].where(live() & node_breakout())
    b = b.withColumn("child", F.rtrim(breakout_child()))
    return b.select("child", *columns) if columns else b


def node_breakout_parents(t: Tables) -> DataFrame:
    """(child, parent) per live hierarchy edge whose parent is a live node configured
    for node breakouts (default breakout 1 or 2 is 'NODEID'). Repeated edges repeat."""
    nodes = t["forecast_nodes"].where(
        live() & ((F.col("default_breakout_1") == NODEID) | (F.col("default_breakout_2") == NODEID)))
    edges = t["node_domain"].where(live())
    return (edges.join(nodes.select(F.col("id").alias("node_id")), "node_id", "inner")
            .select(F.col("domain_value").alias("child"), F.col("node_id").alias("parent")))


def live_edges(t: Tables) -> DataFrame:
    """Distinct live hierarchy edges (parent, child)."""
    return (t["node_domain"].where(live())
            .select(F.col("node_id").alias("parent"), F.col("domain_value").alias("child"))
            .distinct())


def prefixed(df: DataFrame, prefix: str, columns: list[str]) -> list:
    return [df[c].alias(prefix + c) for c in columns]


MEASURE_COLUMNS = list(MEASURES)
