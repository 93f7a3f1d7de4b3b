"""The suite kept current while forecast facts and totals arrive as streams.

Both streamed tables are accumulated batch by batch into an append-only copy (each
batch is written to its own ``batch=<id>`` folder, so a replayed batch overwrites
itself instead of adding rows). A rule compares only rows that share a deal, a line item
or a node, so a batch changes its count by the violations among the rows that share one
with the batch, counted with the batch and without it. These signed changes are kept per
batch, and their sum is the rule's count. Only ``roadmap_counts``, which compares totals
of whole tables, is counted anew. Restarting with the same work folder resumes from
the stream checkpoints; the final counts equal one batch run of the suite. The tables that
are not streamed must stay the same meanwhile.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import breakout_child
from ..plans import dealsize
from ..plans.common import Tables
from ..plans.suite import SUITE_RULES, read_counts
from ..session import checkpointed, new_work_dir
from ..sources.fs import exists
from ..sources.parquet import ForecastTables, tables_of
from ..sources.schemas import SCHEMAS
from .feed import run_to_end, stream_table

STREAMED = ("forecast_roadmap", "forecast_totals")

# Which suite rules read which streamed table; the others read static tables only.
RULES_BY_TABLE = {
    "forecast_roadmap": ["roadmap_channel", "dealsize_seller", "roadmap_counts",
                         "dealsize_manager", "dealsize_unassigned"],
    "forecast_totals": ["budget_overall", "budget_node", "forecast_node_breakout",
                        "forecast_subtotal", "target_amount"],
}


#: Rules over whole tables, whose counts are no sums over groups of rows.
WHOLE_TABLE_RULES = {"roadmap_counts"}
#: Rules whose violations are pairs and can be counted without forming them.
PAIR_COUNTS = {"dealsize_seller": dealsize.dealsize_seller_count, "dealsize_manager": dealsize.dealsize_manager_count}


def _accumulated(spark: SparkSession, work: str, name: str, before: int | None = None) -> DataFrame:
    """The rows of all batches so far, or of those with a number below ``before``."""
    path = f"{work}/feed/{name}"
    if not exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    rows = spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("batch", T.LongType())])).parquet(path)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def _tables(spark: SparkSession, data_dir: str, work: str, streamed: Mapping[str, DataFrame] = {}) -> ForecastTables:
    static = tables_of(spark, data_dir)
    frames = {name: static[name] for name in static if name not in STREAMED}
    frames.update({name: streamed[name] if name in streamed else _accumulated(spark, work, name) for name in STREAMED})
    return ForecastTables(spark, data_dir, frames=frames)


def _related_facts(t: Tables, past: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``past`` whose opportunity or line item a row of ``batch`` has too."""
    dims = t["fdim_roadmap"].select(F.col("id").alias("fdim_roadmap_id"), "rli_id", "opportunity_id")
    met = dims.join(batch.select("fdim_roadmap_id"), "fdim_roadmap_id", "left_semi")
    ids = [dims.join(met.select(key), key, "left_semi").select("fdim_roadmap_id") for key in ("rli_id", "opportunity_id")]
    return past.join(ids[0].union(ids[1]), "fdim_roadmap_id", "left_semi").select(past.columns)


def _related_totals(t: Tables, past: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``past`` about a node, as their own or as the child broken out, that a row of ``batch``
    is about in the same period and revenue type."""
    keys, child = ["node", "fdim_date_id", "revenue_type"], F.rtrim(breakout_child())
    met = batch.select(F.explode(F.array("node_id", child)).alias("node"), *keys[1:]).distinct()
    own = past.withColumn("node", F.col("node_id"))
    others = own.join(met, keys, "left_anti").withColumn("node", child)
    return (own.join(met, keys, "left_semi").select(past.columns)
            .union(others.join(met, keys, "left_semi").select(past.columns)))


RELATED = {"forecast_roadmap": _related_facts, "forecast_totals": _related_totals}


def _count(rule: str, t: Tables) -> int:
    return PAIR_COUNTS[rule](t) if rule in PAIR_COUNTS else SUITE_RULES[rule](t).count()


def _commit_count(spark: SparkSession, work: str, rule: str, n: int) -> None:
    (spark.createDataFrame([(n,)], "violations bigint").coalesce(1)
     .write.mode("overwrite").json(f"{work}/counts/rule={rule}"))


def _add_batch(spark: SparkSession, data_dir: str, work: str, name: str, number: int) -> None:
    """Bring the counts of all rules that read the streamed table ``name`` up to date with its batch ``number``."""
    batch = spark.read.schema(SCHEMAS[name]).parquet(f"{work}/feed/{name}/batch={number:012d}")
    tables = lambda rows: _tables(spark, data_dir, work, {name: rows})
    past = _accumulated(spark, work, name, before=number)
    related = None if past.isEmpty() else checkpointed(RELATED[name](tables(past), past, batch))
    with_batch = tables(batch if related is None else related.union(batch))

    def update(rule: str) -> None:
        if rule in WHOLE_TABLE_RULES:
            return _commit_count(spark, work, rule, _count(rule, _tables(spark, data_dir, work)))
        change = _count(rule, with_batch) - (0 if related is None else _count(rule, tables(related)))
        changes = f"{work}/changes/{rule}"
        spark.createDataFrame([(change,)], "change bigint").coalesce(1).write.mode("overwrite").json(f"{changes}/batch={number:012d}")
        total = spark.read.schema("change bigint, batch bigint").json(changes).where(F.col("batch") <= number)
        _commit_count(spark, work, rule, total.agg(F.sum("change")).first()[0])

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(update, RULES_BY_TABLE[name]))


def suite_incremental_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-rule violation counts, kept current as the two streamed tables arrive."""
    work = work_dir or new_work_dir(spark, "suite-stream")
    lock = threading.Lock()
    for rule in SUITE_RULES:
        if not any(rule in rules for rules in RULES_BY_TABLE.values()) and not exists(
                spark, f"{work}/counts/rule={rule}/_SUCCESS"):
            _commit_count(spark, work, rule, _count(rule, _tables(spark, data_dir, work)))

    def on_batch(name: str):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{work}/feed/{name}/batch={epoch_id:012d}")
            with lock:
                _add_batch(spark, data_dir, work, name, epoch_id)
        return handle

    def run(name: str) -> None:
        feed = stream_table(spark, data_dir, name, max_files_per_trigger)
        run_to_end(feed.writeStream.foreachBatch(on_batch(name)), f"{work}/checkpoint/{name}")

    errors: list[BaseException] = []

    def guarded(target, name):
        try:
            target(name)
        except BaseException as exc:
            errors.append(exc)

    threads = [threading.Thread(target=guarded, args=(run, name)) for name in STREAMED]
    for th in threads:
        th.start()
    for th in threads:
        th.join()
    if errors:
        raise errors[0]
    # A stream with no rows yet produces no batch; count its rules once at the end.
    for name, rules in RULES_BY_TABLE.items():
        for rule in rules:
            if not exists(spark, f"{work}/counts/rule={rule}/_SUCCESS"):
                _commit_count(spark, work, rule, _count(rule, _tables(spark, data_dir, work)))
    return read_counts(spark, work, list(SUITE_RULES)).select("rule", F.col("violations"))
