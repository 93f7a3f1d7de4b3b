"""Correcting stored channels and deal sizes of forecast facts by the rules that the checks apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import differs, empty_or_null
from ..session import checkpointed, new_work_dir
from ..sources.parquet import read_raw, tables_of
from .common import Tables
from .dealsize import _BASE_SQL, base_rows
from .roadmap import CHANNEL_ROWS_SQL, channel_rows


def _agreed(value: str):
    """The only non-NULL value of a group, or NULL."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def right_channels(t: Tables) -> DataFrame:
    """(fact, right_channel) of the facts whose stored channel differs from the only one that the rules give."""
    return (channel_rows(t).groupBy(F.col("rm_id").alias("fact"))
            .agg(_agreed("shouldbe_channel_id").alias("right_channel"), F.first("existing_channel_id").alias("stored"))
            .where(differs("stored", "right_channel")).select("fact", "right_channel"))


def right_deal_sizes(t: Tables) -> DataFrame:
    """(fact, right_deal_size) of the facts whose deal size differs from the one on which the owners of
    their line item and revenue type agree."""
    rows = base_rows(t)
    keys = ["rli_id", "revenue_type"]
    owners = (rows.where(empty_or_null("manager_roadmap_id") & (F.col("lio_indc") == 1))
              .groupBy(*keys).agg(_agreed("dealsize").alias("right_deal_size")).where("right_deal_size is not null"))
    return (rows.join(owners, keys).where(differs("dealsize", "right_deal_size"))
            .groupBy(F.col("roadmap").alias("fact")).agg(_agreed("right_deal_size").alias("right_deal_size")))


def repair_roadmap_facts(facts: DataFrame, t: Tables, path: str) -> DataFrame:
    """Write ``facts`` (as stored) to ``path`` with corrected channels and deal sizes, all else
    unchanged, and return one row per fact that needed a correction. Where the rules give no
    single value, or none is stored, the stored one stays. A second repair changes nothing."""
    right = checkpointed(right_channels(t).withColumn("right_deal_size", F.lit(None).cast("string"))
                         .unionByName(right_deal_sizes(t).withColumn("right_channel", F.lit(None).cast("string")))
                         .groupBy("fact").agg(F.max("right_channel").alias("right_channel"),
                                              F.max("right_deal_size").alias("right_deal_size")))
    found = facts.join(right, F.rtrim(facts["id"]) == right["fact"], "left")
    channel = F.coalesce("right_channel", "misc.channel_id")
    size = F.coalesce("right_deal_size", "misc.deal_size_id")
    (found.withColumn("misc", F.col("misc").withField("channel_id", channel).withField("deal_size_id", size))
     .select(*facts.columns).write.parquet(path))
    return (found.where("fact is not null")
            .select(F.col("fact").alias("id"), "misc.channel_id", channel.alias("right_channel_id"),
                    "misc.deal_size_id", size.alias("right_deal_size_id")).dropDuplicates(["id"]))


def roadmap_facts_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct channels and deal sizes into a new facts table; list the facts that changed."""
    path = f"{new_work_dir(spark, 'repaired')}/forecast_roadmap.parquet"
    return repair_roadmap_facts(read_raw(spark, data_dir, "forecast_roadmap"), tables_of(spark, data_dir), path)


# Reference SQL (DuckDB, raw tables as views).
ROADMAP_FACTS_REPAIR_SQL = f"""
with b as ({_BASE_SQL}),
c as (select rm_id as id, min(shouldbe_channel_id) as channel from ({CHANNEL_ROWS_SQL}) group by 1
      having count(distinct shouldbe_channel_id) = 1),
o as (select rli_id, revenue_type, min(dealsize) as size from b
      where coalesce(manager_roadmap_id, '') = '' and lio_indc = 1 group by 1, 2 having count(distinct dealsize) = 1),
s as (select distinct b.roadmap as id, o.size from b join o on o.rli_id = b.rli_id and o.revenue_type = b.revenue_type),
f as (select distinct rtrim(id) as id, misc.channel_id as channel_id, misc.deal_size_id as deal_size_id from forecast_roadmap),
r as (select f.id, channel_id, case when channel_id is null then null else coalesce(c.channel, channel_id) end as right_channel_id,
             deal_size_id, case when deal_size_id is null then null else coalesce(s.size, deal_size_id) end as right_deal_size_id
      from f left join c on c.id = f.id left join s on s.id = f.id)
select * from r where channel_id <> right_channel_id or deal_size_id <> right_deal_size_id
"""
