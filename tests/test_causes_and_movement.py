"""Causes of budget gaps, repairs of forecast facts and of the rollup, and forecast movement."""

import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import causes, dealsize, facts_repair, movement, roadmap, rollup_repair
from ledgerlint.sources.parquet import ForecastTables, read_raw, tables_of, trim_ids
from ledgerlint.sources.schemas import MEASURES

from builders import breakout, frame, grand
from compare import assert_same_bag

CASES = [(causes.budget_gap_causes, causes.BUDGET_GAP_CAUSES_SQL),
         (facts_repair.roadmap_facts_repair, facts_repair.ROADMAP_FACTS_REPAIR_SQL),
         (movement.forecast_movement, movement.FORECAST_MOVEMENT_SQL)]


@pytest.mark.parametrize("rows", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, rows, query, sql):
    folder, duck = request.getfixturevalue(rows), request.getfixturevalue("duck" if rows == "sf001" else "duck_odd")
    for name in ("forecast_roadmap", "forecast_nodes"):
        duck.execute(f"create or replace view later_{name} as select * from read_parquet('{folder}/later_{name}.parquet')")
    assert assert_same_bag(query(spark, folder), duck, sql)


def test_repaired_facts_pass_the_checks(spark, sf001):
    raw = read_raw(spark, sf001, "forecast_roadmap")
    path = f"{tempfile.mkdtemp(prefix='repair-')}/forecast_roadmap.parquet"
    facts_repair.repair_roadmap_facts(raw, tables_of(spark, sf001), path)
    repaired = spark.read.schema(raw.schema).parquet(path)
    others = [c for c in raw.columns if c != "misc"] + ["misc.id", "misc.lio_indc", "misc.deleted"]
    assert repaired.count() == raw.count() and repaired.select(others).exceptAll(raw.select(others)).isEmpty()
    after = ForecastTables(spark, sf001, frames={"forecast_roadmap": trim_ids(repaired, "forecast_roadmap")})
    unclear = (roadmap.channel_rows(after).groupBy("rm_id").agg(F.countDistinct("shouldbe_channel_id").alias("n")).where("n > 1"))
    assert roadmap.roadmap_channel_check(after).join(unclear, "rm_id", "left_anti").isEmpty()
    divided = (dealsize.base_rows(after).where("coalesce(manager_roadmap_id, '') = '' and lio_indc = 1")
               .groupBy("rli_id", "revenue_type").agg(F.countDistinct("dealsize").alias("n")).where("n > 1"))
    assert dealsize.dealsize_manager_check(after).join(divided, ["rli_id", "revenue_type"], "left_anti").isEmpty()
    assert facts_repair.repair_roadmap_facts(repaired, after, f"{path}-again").isEmpty()


def _right_values(rows: list[dict], m: str) -> dict:
    """Right values by id, found by recursion from each row to what it is made of."""
    rows = list({r["id"]: r for r in rows if r["deleted"] == 0}.values())
    totals, parts = defaultdict(list), defaultdict(list)
    kind = {}
    for r in rows:
        keys = [r[f"breakout_{i}_key"] for i in (1, 2, 3)]
        if keys == ["TOTAL"] * 3:
            kind[r["id"]] = "total"
            totals[r["fdim_date_id"], r["revenue_type"], r["node_id"]].append(r)
        elif r["breakout_group"] == 1 and keys[2] in ("TOTAL", None):
            if r["breakout_indc"] == 1 and keys[0] == "NODEID" and keys[1] in ("TOTAL", None):
                kind[r["id"]] = (r["breakout_1_value"] or "").rstrip(" ")
                parts[r["fdim_date_id"], r["revenue_type"], r["node_id"]].append(r)
            elif r["breakout_indc"] == 2 and keys[1] == "NODEID":
                kind[r["id"]] = (r["breakout_2_value"] or "").rstrip(" ")

    def reached(place, goal, seen):
        for r in parts.get(place, []):
            child = (*place[:2], kind[r["id"]])
            if child == goal or child not in seen and reached(child, goal, seen | {child}):
                return True
        return False

    def right(r):
        place = (r["fdim_date_id"], r["revenue_type"], r["node_id"])
        if kind[r["id"]] == "total":
            if reached(place, place, frozenset()):
                return r[m]
            values = [v for p in parts.get(place, []) if (v := right(p)) is not None]
            return sum(values) if values else r[m]
        found = {right(c) for c in totals.get((*place[:2], kind[r["id"]]), [])} - {None}
        return found.pop() if len(found) == 1 else r[m]

    return {r["id"]: right(r) for r in rows if r["id"] in kind}


def _check_rollup(spark, raw):
    path = f"{tempfile.mkdtemp(prefix='repair-')}/forecast_totals.parquet"
    changed = {(r.id, r.measure): r.right_value for r in rollup_repair.repair_forecast_rollup(raw, path).collect()}
    rows = [r.asDict() for r in trim_ids(raw, "forecast_totals").collect()]
    want = {}
    for m in MEASURES:
        right = _right_values(rows, m)
        want |= {(r["id"], m): right[r["id"]] for r in rows if r["id"] in right and right[r["id"]] != r[m]}
    assert changed == want and want
    repaired = spark.read.schema(raw.schema).parquet(path)
    others = [c for c in raw.columns if c not in MEASURES]
    assert repaired.count() == raw.count() and repaired.select(others).exceptAll(raw.select(others)).isEmpty()
    assert rollup_repair.repair_forecast_rollup(repaired, f"{path}-again").isEmpty()


def test_rollup_repair_of_stored_totals(spark, sf0001):
    _check_rollup(spark, read_raw(spark, sf0001, "forecast_totals"))


def test_rollup_repair_of_cycles_and_gaps(spark):
    """Made-up nodes: a chain, a cycle, a leaf with two totals, and a breakout without a child."""
    rows = [grand("top", swon=1), breakout("top", "mid", swon=2), breakout("top", "gone", swon=5), grand("mid", swon=None),
            breakout("mid", "leaf", swon=None), breakout("mid", "twice", swon=7), grand("leaf", swon=10), grand("leaf", swon=10),
            grand("twice", swon=3), grand("twice", swon=4, id="other"), grand("x", swon=1), breakout("x", "y", swon=9),
            grand("y", swon=2), breakout("y", "x", swon=9), breakout("over", "x", level=2, swon=0), grand("over", swon=6)]
    for row in rows:
        row["swon"] = None if row["swon"] is None else Decimal(row["swon"])
    _check_rollup(spark, frame(spark, "forecast_totals", rows))
