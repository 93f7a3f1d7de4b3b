"""Snapshot differences, violation changes, budget repairs and worklists."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import budget, repair, snapshots, suite, worklist
from ledgerlint.sources.parquet import ForecastTables, read_raw, tables_of, trim_ids


def test_changed_rows_ignore_blanks_and_list_order(spark):
    schema = "id string, name string, tags array<string>, n int"
    earlier = spark.createDataFrame([("a ", "x", ["p", "q"], 1), ("a", "x", ["p", "q"], 1), ("b", None, None, 2),
                                     ("c", "z", [], None)], schema)
    later = spark.createDataFrame([("a", "x  ", ["q ", "p"], 1), ("b", "", None, 3), ("d", "w", [], 4)], schema)
    got = {tuple(r) for r in snapshots.changed_rows(earlier, later).collect()}
    assert got == {("b", "changed", "name,n"), ("c", "removed", ""), ("d", "added", "")}
    assert snapshots.changed_rows(earlier, earlier).isEmpty()


def test_snapshot_diff_finds_added_and_removed_ids(spark, sf001, duck):
    for name in snapshots.LATER_TABLES:
        duck.execute(f"create or replace view later_{name} as "
                     f"select * from read_parquet('{sf001}/later_{name}.parquet')")
    got = snapshots.snapshot_diff(spark, sf001).where("change != 'changed'").select("table_name", "id", "change")
    assert sorted(map(tuple, got.collect())) == sorted(duck.execute(snapshots.SNAPSHOT_KEYS_SQL).fetchall())


def test_equal_snapshots_change_no_violations(spark, sf0001):
    t = tables_of(spark, sf0001)
    assert snapshots.violation_changes_between(t, t).isEmpty()


def test_repaired_budgets_agree_with_their_detail(spark, sf001):
    t = tables_of(spark, sf001)
    raw = read_raw(spark, sf001, "forecast_totals")
    path = f"{tempfile.mkdtemp(prefix='repair-')}/forecast_totals.parquet"
    assert not repair.repair_budget_totals(raw, t, path).isEmpty()
    repaired = spark.read.parquet(path)
    others = [c for c in raw.columns if c != "budget_amount"]
    assert repaired.schema == raw.schema and repaired.count() == raw.count()
    assert repaired.select(others).exceptAll(raw.select(others)).isEmpty()
    after = ForecastTables(spark, sf001, frames={"forecast_totals": trim_ids(repaired, "forecast_totals")})
    assert budget.budget_overall_check(after).isEmpty()
    assert repair.repair_budget_totals(repaired, after, f"{path}-again").isEmpty()


def test_every_violation_reaches_a_worklist(spark, sf0001):
    t = tables_of(spark, sf0001)
    routed = worklist.routed_violations(t).groupBy("rule").agg(F.countDistinct("violation").alias("n")).collect()
    want = {name: rule(t).distinct().count() for name, rule in suite.SUITE_RULES.items()
            if name not in worklist.GLOBAL_RULES}
    assert {r.rule: r.n for r in routed} == {k: v for k, v in want.items() if v}
