"""References and drift found from column values, against plain counting over the same rows."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from ledgerlint.plans import discovery, profiling
from ledgerlint.session import ensure_checkpoint_dir
from ledgerlint.sources.parquet import read_raw, table_path
from ledgerlint.sources.schemas import SCHEMAS, TABLES


def _values(row, field):
    """(column, value) of every leaf of one field of a row."""
    value, kind = row[field.name], field.dataType.typeName()
    if kind == "struct":
        return [(f"{field.name}.{f.name}", value[f.name] if value else None) for f in field.dataType.fields]
    if kind == "array":
        return [(f"{field.name}.{f.name}", e[f.name]) for e in value or [] for f in field.dataType.elementType.fields]
    return [(field.name, value)]


def _cells(rows, schema):
    found = defaultdict(Counter)
    for row in rows:
        for field in schema.fields:
            for column, value in _values(row, field):
                found[column][value.rstrip(" ") if isinstance(value, str) else value] += 1
    return found


def test_references_match_plain_counting(spark, odd):
    holders, repeated = defaultdict(set), set()
    for name in TABLES:
        rows, seen = {repr(r): r for r in read_raw(spark, odd, name).collect()}.values(), set()
        for row in rows:
            cells = {(f"{name}.{c}", v.rstrip(" ")) for f in SCHEMAS[name].fields for c, v in _values(row, f) if isinstance(v, str) and v.strip(" ")}
            repeated |= {c for c, v in cells if (c, v) in seen}
            seen |= cells
            for c, v in cells:
                holders[c].add(v)
    want = {(a, b, len(x), len(x & y)) for a, x in holders.items() for b, y in holders.items()
            if a != b and b not in repeated and 100 * len(x & y) >= 95 * len(x)}
    got = [tuple(r) for r in discovery.reference_discovery(spark, odd).collect()]
    assert set(got) == want and len(got) == len(want) > 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_drift_matches_plain_counting(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): r for r in discovery.snapshot_drift(spark, data).collect()}
    moved = 0
    for name in ("forecast_nodes", "targets", "forecast_roadmap"):
        both = [_cells(spark.read.schema(SCHEMAS[name]).parquet(table_path(data, n)).collect(), SCHEMAS[name]) for n in (name, f"later_{name}")]
        for column in both[0]:
            x, y = (side[column] for side in both)
            nulls = [round(side[None] / side.total(), 6) for side in (x, y)]
            x, y = (Counter({v: n for v, n in side.items() if v is not None}) for side in (x, y))
            apart = [x[v] / x.total() - y[v] / y.total() for v in sorted(x | y)] if x and y else []
            if not x or not y:
                assert got[name, column].distance is None
                continue
            if isinstance(next(iter(x)), str):
                distance = sum(map(abs, apart)) / 2
            else:
                distance = max(abs(sum(apart[:i + 1])) for i in range(len(apart))) if len(apart) < 3000 else None
            r = got[name, column]
            assert [r.earlier_null_share, r.later_null_share] == pytest.approx(nulls, abs=2e-6)
            assert r.new_values == len(y.keys() - x.keys())
            assert distance is None or r.distance == pytest.approx(distance, abs=2e-6)
            moved += r.distance > 0
    assert moved > 5


def test_columns_of_empty_tables_are_reported(spark):
    rows = [(1, "a", [("x", datetime.date(2020, 1, 1))])]
    df = spark.createDataFrame(rows, "n int, s string, l array<struct<s: string, d: date>>")
    got = {r.column_name: r for r in discovery.drift({"t": (df.limit(0), df)}).collect()}
    assert set(got) == {"n", "s", "l.s", "l.d"}
    assert all(r.earlier_null_share is None and r.later_null_share == 0 and r.new_values == 1 and r.distance is None for r in got.values())
    profile = {r.column_name: tuple(r)[2:] for r in profiling.column_profile_check({"t": df.limit(0)}).collect()}
    assert profile == {"n": (0, 0, None, None, 0, None), "s": (0, 0, 0, 0, 0, None), "l": (0, 0, None, None, None, None)}


def test_drift_keeps_only_totals_in_the_checkpoint_folder(spark):
    root = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    columns = ["id as n", "id / 4 as share", "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, id) as at", "string(id) as s"]
    earlier, later = spark.range(40_000).selectExpr(*columns), spark.range(10_000, 40_000).selectExpr(*columns)
    known = set(root.rglob("rdd-*"))
    found = discovery.drift({"t": (earlier, later)})
    assert {tuple(r) for r in found.collect()} == {("t", c, 0.0, 0.0, 0, 0.25) for c in ("n", "share", "at", "s")}
    written = sum(f.stat().st_size for folder in set(root.rglob("rdd-*")) - known for f in folder.glob("part-*"))
    assert 0 < written < 40_000
