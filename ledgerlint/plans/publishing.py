"""Publishing a consistent snapshot: the largest set of live rows in which every reference resolves.

Ids without a live row are lost; so are ids whose rows all refer to lost ones, and so on, round by round, until a round
loses none. Rows that only refer to each other stay. The rounds keep only lost ids, which are few, and look for them in the
tables' id columns. Whole rows go straight from the tables to the snapshot; only repeated and broken ones are grouped.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import live, not_blank
from ..operators.keys import row_digest
from ..session import checkpointed, new_work_dir
from ..sources.jdbc import publish
from ..sources.parquet import raw_tables_of
from .common import Tables
from .integrity import REFERENCES, row_references

REFERRING_TABLES = ["financials", "forecast_totals", "fdim_date", "node_domain", "forecast_nodes", "roadmaps", "fdim_roadmap",
                    "forecast_roadmap", "revenue_line_items", "opportunities", "targets"]
#: The tables that each table refers to.
_TARGETS = {name: {target for _, referring, _, target, _ in REFERENCES if referring == name} for name in REFERRING_TABLES}
_REFERRED = sorted(set().union(*_TARGETS.values()))
_KEY = ["table_name", "row"]
#: Up to this many ids or digests are sent to every executor, so that the tables they are looked for in stay where they are.
SENT_ROWS = 2_000_000


def _sent(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SENT_ROWS else df


def _digest(df: DataFrame) -> Column:
    return F.unhex(row_digest(df)).alias("row")


def _links(t: Tables, name: str, *columns: Column) -> DataFrame:
    """``columns`` with (reference, target, value) for every reference of a table's live rows."""
    return t[name].where(live()).select(*columns, F.inline(row_references(name))).where(not_blank("value"))


def lost_ids(t: Tables) -> DataFrame:
    """(target, value) of every id that rows refer to but that no published row has, and of ids lost with them."""
    held = [t[name].where(live()).select(F.lit(name).alias("target"), F.rtrim("id").alias("value"), F.lit(True).alias("held")) for name in _REFERRED]
    wanted = [_links(t, name).select("target", "value", F.lit(False).alias("held")) for name in REFERRING_TABLES if _TARGETS[name]]
    lost = (reduce(DataFrame.union, held + wanted).groupBy("target", "value").agg(F.max("held").alias("held"))
            .where("not held").select("target", "value"))
    both = [name for name in _REFERRED if _TARGETS[name]]
    own = lambda name: (F.lit(name).alias("table_name"), F.rtrim("id").alias("id"))
    gone = None
    while True:
        lost = checkpointed(lost)
        gone = lost if gone is None else gone.union(lost)
        found = lost.count()
        if not found:
            return gone
        hit = checkpointed(reduce(DataFrame.union, [_links(t, name, *own(name)) for name in both]).where("id is not null")
                           .join(_sent(lost, found), ["target", "value"]).select("table_name", "id").distinct())
        # An id is lost with the last row that has it, so all rows of the ids found are looked at.
        rows = (reduce(DataFrame.union, [t[name].where(live()).select(*own(name), row_references(name).alias("references")) for name in both])
                .join(_sent(hit, hit.count()), ["table_name", "id"]))
        broken = (rows.select("*", F.inline("references")).join(gone.withColumn("gone", F.lit(True)), ["target", "value"], "left")
                  .groupBy("table_name", "id", "references").agg(F.max(F.coalesce("gone", F.lit(False))).alias("broken")))
        lost = (broken.groupBy("table_name", "id").agg(F.min("broken").alias("broken")).where("broken")
                .select(F.col("table_name").alias("target"), F.col("id").alias("value")).join(gone, ["target", "value"], "left_anti"))


def broken_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Live rows that stand in a table more than once as (table_name, row, copies), and those that cannot be published as
    (table_name, row, broken), with the names of their references that find no target among the published rows. ``row`` is
    the row's digest."""
    digests = [t[name].where(live()).select(F.lit(name).alias("table_name"), _digest(t[name])) for name in REFERRING_TABLES]
    repeated = reduce(DataFrame.union, digests).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    gone = lost_ids(t)
    sizes = {r["target"]: r["count"] for r in gone.groupBy("target").count().collect()}
    broken = [_links(t, name, F.lit(name).alias("table_name"), _digest(t[name]))
              .join(_sent(gone.where(F.col("target").isin(*targets)), sum(sizes.get(target, 0) for target in targets)), ["target", "value"])
              .select(*_KEY, "reference") for name, targets in _TARGETS.items() if targets]
    return repeated, reduce(DataFrame.union, broken).groupBy(*_KEY).agg(F.sort_array(F.collect_set("reference")).alias("broken"))


def publish_consistent(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the consistent rows of the snapshot in ``data_dir`` as a new snapshot below ``root``, values unchanged.

    The snapshot's folder is complete once its marker is written, last. Rows that do not fit go to ``quarantine`` beside the
    tables, each with the names of its broken references. Tables without a deleted flag are copied as they are. Returns
    (table_name, live_rows, published, quarantined), one row per table, empty ones included.
    """
    t = raw_tables_of(spark, data_dir)
    repeated, broken = broken_rows(t)
    marked = checkpointed(repeated.join(broken, _KEY, "full"))
    found = {r["table_name"]: r for r in marked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus"),
        F.count("broken").alias("quarantined")).collect()}
    snapshot = f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex}"

    def write(name: str) -> tuple[str, int, int, int] | None:
        df = t[name]
        if name not in REFERRING_TABLES:
            df.write.parquet(f"{snapshot}/{name}.parquet")
            return None
        rows, surplus, quarantined = (found[name][c] for c in ("rows", "surplus", "quarantined")) if name in found else (0, 0, 0)
        here = _sent(marked.where(F.col("table_name") == name).select("row", "broken"), rows)
        whole = df.where(live()).withColumn("row", _digest(df))
        apart = checkpointed(whole.join(here, "row").dropDuplicates(["row"]))
        (whole.join(here, "row", "left_anti").select(df.columns).union(apart.where("broken is null").select(df.columns))
         .write.parquet(f"{snapshot}/{name}.parquet"))
        apart.where("broken is not null").drop("row").write.parquet(f"{snapshot}/quarantine/{name}.parquet")
        distinct = df.where(live()).count() - surplus
        return name, distinct, distinct - quarantined, quarantined

    for name in t:
        t[name]
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = [found for found in pool.map(write, t) if found]
    publish(spark, snapshot, [(name, published) for name, _, published, _ in counts])
    return spark.createDataFrame(counts, "table_name string, live_rows bigint, published bigint, quarantined bigint")


def consistent_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consistent part of the snapshot in ``data_dir`` below the checkpoint folder."""
    return publish_consistent(spark, data_dir, new_work_dir(spark, "published"))
