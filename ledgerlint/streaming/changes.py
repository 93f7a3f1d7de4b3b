"""Hourly change counts of forecast facts as a windowed stream over ``date_modified``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.fs import exists, list_names
from .feed import run_to_end, stream_table


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete ``version=`` of a versioned table, if any."""
    versions = [n for n in list_names(spark, table_dir) if n.startswith("version=")]
    for name in reversed(versions):
        if exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            return f"{table_dir}/{name}"
    return None


def roadmap_changes_hourly(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per one-hour tumbling window of ``date_modified`` and revenue type: rows changed and
    live rows changed.

    Late rows must count in their own window however late they are, so no watermark
    drops them; the state holds one row per (hour, revenue type), which the fixed time
    span bounds. Each batch writes the complete result as a new version.
    """
    work = work_dir or new_work_dir(spark, "changes-hourly")
    facts = stream_table(spark, data_dir, "forecast_roadmap", max_files_per_trigger)
    counts = facts.groupBy(F.window("date_modified", "1 hour"), "revenue_type").agg(
        F.count(F.lit(1)).alias("changes"), F.sum((F.col("deleted") == 0).cast("long")).alias("live_changes"))
    result_dir = f"{work}/result"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(F.col("window.start").alias("window_start"), "revenue_type", "changes",
                           F.coalesce(F.col("live_changes"), F.lit(0)).alias("live_changes"))
        out.write.mode("overwrite").parquet(f"{result_dir}/version={epoch_id:012d}")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint")
    latest = latest_version(spark, result_dir)
    schema = "window_start timestamp_ntz, revenue_type string, changes bigint, live_changes bigint"
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


# Reference SQL (DuckDB, raw tables as views) for the final hourly counts.
ROADMAP_CHANGES_HOURLY_SQL = """
select date_trunc('hour', date_modified) as window_start, revenue_type, count(*) as changes,
  count(*) filter (where deleted = 0) as live_changes
from forecast_roadmap group by all
"""
