"""Estimates against exact counts and ranks computed independently in DuckDB."""

import pytest

from ledgerlint.plans import profiling
from ledgerlint.sources.schemas import SCHEMAS, TABLES


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_id_estimates_within_bound(spark, request, folder):
    import duckdb
    path = request.getfixturevalue(folder)
    got = {r.table_name: r for r in profiling.approx_distinct_ids(spark, path).collect()}
    assert list(got) == list(TABLES)
    con = duckdb.connect()
    for name in TABLES:
        first = SCHEMAS[name].fields[0].name
        exact = con.execute(f"select count(distinct rtrim({first})) from "
                            f"read_parquet('{path}/{name}.parquet')").fetchone()[0]
        row = got[name]
        assert row.exact_bound_pct == 5
        if exact <= 1000:
            assert row.estimate == exact, name
        else:
            assert abs(row.estimate - exact) <= 0.05 * exact, (name, row.estimate, exact)


def test_amount_quantiles_within_rank_error(spark, odd, duck_odd):
    rows = duck_odd.execute(
        "select revenue_type, seller_amount_usd from forecast_roadmap "
        "where deleted = 0 and fact_type = 1 and seller_amount_usd is not null").fetchall()
    groups = {}
    for rt, amount in rows:
        groups.setdefault(rt, []).append(int(amount))
    got = profiling.approx_amount_quantiles(spark, odd).collect()
    assert {(r.revenue_type, r.q) for r in got} == {(g, q) for g in groups for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(groups[r.revenue_type])
        n = len(values)
        # Ranks (1-based) at which the reported amount sits.
        lo = sum(v < int(r.amount) for v in values) + 1
        hi = sum(v <= int(r.amount) for v in values)
        assert hi >= lo, "the amount must be a value of the group"
        target = r.q * n
        assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1, (r, n, lo, hi)


def test_heavy_nodes_include_every_one_percent_node(spark, odd, duck_odd):
    exact = dict(duck_odd.execute(
        "select rtrim(node_id), count(*) from forecast_totals group by 1").fetchall())
    total = sum(exact.values())
    got = {r.node_id: r.estimated_rows for r in profiling.approx_heavy_nodes(spark, odd).collect()}
    for node, n in exact.items():
        if n >= 0.01 * total:
            assert node in got
        if n < 0.005 * total:
            assert node not in got
    for node, est in got.items():
        assert abs(est - exact[node]) <= 0.005 * total


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_report_matches_plain_counts(spark, request, folder):
    from pyspark.sql import functions as F

    from ledgerlint.sources.parquet import load_table
    path = request.getfixturevalue(folder)
    got = {r.table_name: r for r in profiling.load_forecast_snapshot(spark, path).collect()}
    assert list(got) == list(TABLES)
    for name in TABLES:
        df = load_table(spark, path, name)
        rows = df.count()
        live = df.where(F.col("deleted") == 0).count() if "deleted" in df.columns else None
        assert (got[name].rows, got[name].live_rows, got[name].repeated_rows) == (
            rows, live, rows - df.distinct().count()), name
        assert spark.table(name).count() == rows
