"""The channel check as a stream: violations for forecast facts as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.roadmap import DEFAULT_CHANNEL_RULES, ChannelRules, channel_rows
from ..session import new_work_dir
from ..sources.parquet import tables_of
from .feed import run_to_end, stream_table


def channel_check_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         rules: ChannelRules = DEFAULT_CHANNEL_RULES,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream forecast facts through the channel rules against the current dimension tables.

    Each fact is joined (stream-static) with the roadmap, line item, opportunity and
    owner nodes; violations go to a Parquet file sink whose commit log makes the
    output exactly-once, so a restart with the same ``work_dir`` continues without
    loss or duplication. Returns the committed violations.
    """
    work = work_dir or new_work_dir(spark, "channel-stream")
    facts = stream_table(spark, data_dir, "forecast_roadmap", max_files_per_trigger)
    rows = channel_rows(tables_of(spark, data_dir), facts=facts, rules=rules)
    violations = rows.where(F.col("existing_channel_id") != F.col("shouldbe_channel_id"))
    writer = violations.writeStream.format("parquet").option("path", f"{work}/violations")
    run_to_end(writer, f"{work}/checkpoint")
    return spark.read.schema(violations.schema).parquet(f"{work}/violations")
