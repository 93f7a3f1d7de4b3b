"""Suite runs, sinks and streams: round trips, restarts and resumed runs."""

import datetime
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlint.operators.keys import latest_by_key
from ledgerlint.plans import roadmap, suite
from ledgerlint.sources.parquet import SchemaMismatch, load_table, read_raw, tables_of
from ledgerlint.sources.schemas import TABLES
from ledgerlint.streaming.channel import channel_check_stream
from ledgerlint.streaming.suite_stream import STREAMED, suite_incremental_stream
from ledgerlint.streaming.upsert import upsert_stream


def test_suite_round_trip_and_empty_rule(spark, sf0001):
    out = tempfile.mkdtemp(prefix="suite-")
    rules = dict(suite.SUITE_RULES)
    rules["nothing_wrong"] = lambda t: t["deal_size_attr"].where(F.lit(False))
    counts = {r.rule: r.violations for r in suite.run_suite(spark, sf0001, out, rules=rules).collect()}
    assert counts["nothing_wrong"] == 0 and set(counts) == set(rules)
    summary = json.loads(spark.read.text(f"{out}/summary").first().value)
    assert summary == counts
    lines = spark.read.text(f"{out}/violations").groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in lines} == {k: v for k, v in counts.items() if v}
    for row in spark.read.text(f"{out}/violations/rule=budget_node").collect():
        assert set(json.loads(row.value)) == {"revenue_type", "fdim_date_id", "node_id", "budget_amount"}


def test_suite_resume_replaces_partial_output(spark, sf0001):
    whole = {r.rule: r.violations for r in suite.run_suite(
        spark, sf0001, tempfile.mkdtemp(prefix="suite-")).collect()}
    out = tempfile.mkdtemp(prefix="suite-")
    suite.run_suite(spark, sf0001, out, stop_after=3)
    assert not os.path.exists(f"{out}/summary")
    fourth = list(suite.SUITE_RULES)[3]
    os.makedirs(f"{out}/violations/rule={fourth}", exist_ok=True)
    with open(f"{out}/violations/rule={fourth}/part-stale.txt", "w") as fh:
        fh.write('{"stale": true}\n' * 5)  # made-up leftovers of an interrupted write
    resumed = {r.rule: r.violations for r in suite.run_suite(spark, sf0001, out).collect()}
    assert resumed == whole
    written = spark.read.text(f"{out}/violations/rule={fourth}").count()
    assert written == whole[fourth]


def _copy_snapshot(spark, src, skip=()):
    """A writable copy of a snapshot folder, each table as a folder of part files."""
    dst = tempfile.mkdtemp(prefix="snapshot-")
    for name in TABLES:
        if name not in skip:
            read_raw(spark, src, name).write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_channel_stream_restart_equals_batch(spark, sf0001):
    data = _copy_snapshot(spark, sf0001, skip=("forecast_roadmap",))
    facts = read_raw(spark, sf0001, "forecast_roadmap")
    first, second = facts.where(F.col("date_modified") < "2017-07-01"), facts.where(
        ~(F.col("date_modified") < "2017-07-01"))
    work = tempfile.mkdtemp(prefix="stream-")
    first.repartition(3).write.parquet(f"{data}/forecast_roadmap.parquet")
    channel_check_stream(spark, data, work, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(f"{data}/forecast_roadmap.parquet")
    streamed = channel_check_stream(spark, data, work, max_files_per_trigger=1)
    batch = roadmap.roadmap_channel(spark, data)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_suite_counts_follow_several_batches_and_a_stop(spark, sf001):
    data, work = _copy_snapshot(spark, sf001, skip=STREAMED), tempfile.mkdtemp(prefix="stream-")
    for turn in (0, 1):
        for name in STREAMED:  # each delivery holds rows of the same deals and nodes
            rows = read_raw(spark, sf001, name).where(F.pmod(F.xxhash64("id"), F.lit(2)) == turn)
            rows.repartition(2 - turn).write.mode("append").parquet(f"{data}/{name}.parquet")
        streamed = suite_incremental_stream(spark, data, work, max_files_per_trigger=1)
    got = {r.rule: r.violations for r in streamed.collect()}
    assert got == {r.rule: r.violations for r in suite.forecast_suite_run(spark, sf001).collect()}
    assert len(os.listdir(f"{work}/changes/dealsize_seller")) == 3


def test_upsert_restart_gives_the_same_table(spark, sf0001):
    data = _copy_snapshot(spark, sf0001, skip=("targets",))
    rows = read_raw(spark, sf0001, "targets")
    table_dir = tempfile.mkdtemp(prefix="current-")
    rows.where(F.col("date_modified") < "2017-07-01").write.parquet(f"{data}/targets.parquet")
    upsert_stream(spark, data, "targets", table_dir)
    rows.where(~(F.col("date_modified") < "2017-07-01")).write.mode("append").parquet(
        f"{data}/targets.parquet")
    merged = upsert_stream(spark, data, "targets", table_dir)
    expected = latest_by_key(load_table(spark, sf0001, "targets"), "id", "date_modified")
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0
    assert merged.groupBy("id").count().where("count > 1").count() == 0


def test_sql_rules_from_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="rules-")
    with open(f"{folder}/live_targets_without_amount.sql", "w") as fh:
        fh.write("select id, `node_id` as `node id.x` from targets where deleted = 0 and amount is null;\n")
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a rule\n")
    rules = suite.rules_from_folder(spark, folder)
    assert list(rules) == ["live_targets_without_amount"]
    out = tempfile.mkdtemp(prefix="suite-")
    counts = {r.rule: r.violations for r in suite.run_suite(spark, sf0001, out, rules=rules).collect()}
    expected = read_raw(spark, sf0001, "targets").where("deleted = 0 and amount is null").count()
    assert counts == {"live_targets_without_amount": expected}
    for row in spark.read.text(f"{out}/violations").collect():
        assert set(json.loads(row.value)) == {"id", "node id.x"}


def test_upsert_rewrites_only_touched_buckets_and_survives_a_stop(spark, sf0001, monkeypatch):
    from ledgerlint.streaming import upsert
    rows = load_table(spark, sf0001, "targets")
    table_dir = tempfile.mkdtemp(prefix="current-")
    upsert.merge_batch(spark, rows, "targets", table_dir, buckets=16)
    before = upsert.current_buckets(spark, table_dir)[2]
    one = rows.orderBy("id").limit(1)
    later = one.withColumn("date_modified", F.lit(datetime.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    later = later.withColumn("amount", F.lit(Decimal(123456789)).cast("decimal(18,0)"))
    # A stop between writing the buckets and publishing them leaves the table as it was.
    with monkeypatch.context() as m:
        m.setattr(upsert, "_MANIFEST", "no schema")
        m.setattr(upsert, "current_buckets", lambda *a: (1, 16, dict(before)))
        with pytest.raises(Exception):
            upsert.merge_batch(spark, later, "targets", table_dir)
    assert upsert.current_buckets(spark, table_dir)[2] == before
    upsert.merge_batch(spark, later, "targets", table_dir)
    upsert.merge_batch(spark, later, "targets", table_dir)
    after = upsert.current_buckets(spark, table_dir)[2]
    assert set(after) == set(before) and sum(before[b] != after[b] for b in before) == 1
    merged = upsert.read_current(spark, table_dir, "targets")
    expected = latest_by_key(rows.unionByName(later), "id", "date_modified")
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0


def test_late_files_changed_inputs_and_bad_files(spark, sf0001):
    data = _copy_snapshot(spark, sf0001, skip=("targets",))
    rows, table_dir = read_raw(spark, sf0001, "targets"), tempfile.mkdtemp(prefix="current-")
    path, out = f"{data}/targets.parquet", tempfile.mkdtemp(prefix="suite-")
    early = F.col("date_modified") < "2017-07-01"
    rules = {"all_targets": lambda t: t["targets"].select("id")}
    rows.where(early).coalesce(1).write.parquet(path)
    upsert_stream(spark, data, "targets", table_dir)
    first = suite.run_suite(spark, data, out, rules=rules).first().violations
    known = set(os.listdir(path))
    rows.where(~early).coalesce(1).write.mode("append").parquet(path)
    for file in set(os.listdir(path)) - known:  # delivered with a file time of a month before
        os.utime(f"{path}/{file}", (1, os.path.getmtime(f"{path}/{file}") - 30 * 86400))
    assert upsert_stream(spark, data, "targets", table_dir).count() == rows.select(F.rtrim("id")).distinct().count()
    # The finished suite run is not resumed: the new rows count.
    assert first < suite.run_suite(spark, data, out, rules=rules).first().violations == rows.count()
    rows.limit(1).drop("amount").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        tables_of(spark, data, verify=True)["targets"]


def test_numbering_with_further_columns_and_null_keys(spark):
    from ledgerlint.operators.keys import number_within_key
    df = spark.range(30_000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("k"), "id", F.lit(1).alias("w"),
                                    F.concat(F.lit("row "), "id").alias("more"))
    got = number_within_key(df, ["k"], "id", "w", "n", 7)
    plain = df.withColumn("n_to", F.row_number().over(Window.partitionBy("k").orderBy("id")).cast("long"))
    assert got.select(*plain.columns).exceptAll(plain).isEmpty() and got.count() == 30_000

