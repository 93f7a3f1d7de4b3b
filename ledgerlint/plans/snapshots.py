"""Comparing two snapshots of the forecast tables: which rows changed, and which violations moved.

A later delivery may hold only some tables; the others are taken from the earlier one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ..session import checkpointed, new_work_dir
from ..sources.jsonl import json_lines
from ..sources.parquet import ForecastTables, table_path, tables_of, trim_ids
from ..sources.schemas import SCHEMAS
from .common import Tables
from .suite import SUITE_RULES

#: Tables of a later delivery, stored beside the earlier ones under this prefix.
LATER = "later_"
LATER_TABLES = ["forecast_totals", "forecast_nodes", "targets", "forecast_roadmap"]
#: Up to this many digests of moved violations are sent to every executor, so that the written lines are not shuffled.
SENT_ROWS = 2_000_000


def later_tables_of(spark: SparkSession, data_dir: str) -> ForecastTables:
    """The later snapshot: redelivered tables, and the earlier ones where there is no new delivery."""
    frames = {name: trim_ids(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, LATER + name)), name)
              for name in LATER_TABLES}
    return ForecastTables(spark, data_dir, frames=frames)


def _comparable(value: Column, dtype: DataType) -> Column:
    """``value`` without trailing blanks in any string and with its lists in order."""
    if isinstance(dtype, StringType):
        return F.rtrim(value)
    if isinstance(dtype, StructType):
        return F.when(value.isNotNull(), F.struct(*[
            _comparable(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, ArrayType):
        return F.array_sort(F.transform(value, lambda e: _comparable(e, dtype.elementType)))
    return value


def changed_rows(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """(id, change, changed_columns) for every key whose row was added, removed or changed.

    Rows that share a key are copies and count once. Both sides are tagged and grouped by key
    in one shuffle; trailing blanks and the order of list entries make no difference, and
    NULL equals only NULL. ``changed_columns`` follows the table's column order.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.rtrim(key).alias("id"), F.lit(name).alias("side"), F.struct(*[
            _comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in earlier.schema.fields]).alias("row"))

    both = side(earlier, "earlier").unionByName(side(later, "later")).groupBy("id").agg(
        *[F.min(F.when(F.col("side") == s, F.col("row"))).alias(s) for s in ("earlier", "later")])
    differing = F.array_compact(F.array(*[
        F.when(~F.col("earlier")[c].eqNullSafe(F.col("later")[c]), F.lit(c)) for c in earlier.columns]))
    change = (F.when(F.col("earlier").isNull(), "added").when(F.col("later").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (both.withColumn("change", change).where("change is not null")
            .select("id", "change", F.when(F.col("change") == "changed", F.array_join(differing, ","))
                    .otherwise("").alias("changed_columns")))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed and changed between the earlier and the later snapshot, per table."""
    earlier, later = tables_of(spark, data_dir), later_tables_of(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        changed_rows(earlier[name], later[name]).select(F.lit(name).alias("table_name"), "*")
        for name in LATER_TABLES])


def violation_changes_between(earlier: Tables, later: Tables) -> DataFrame:
    """(rule, violation, change, copies) for every violation of the suite that one snapshot has
    more often than the other; ``violation`` is the row as its JSON line.

    The lines are written once, compressed. Only their digests are shuffled, counting +1 in the later snapshot and -1 in
    the earlier one, so that equal lines cancel out; then the few lines that moved are read again.
    """
    spark = earlier["forecast_totals"].sparkSession
    folder = new_work_dir(spark, "violation-changes")

    def write(job: tuple[str, Tables, int]) -> None:
        name, tables, sign = job
        (json_lines(SUITE_RULES[name](tables)).select(F.unhex(F.md5("line")).alias("digest"), F.col("line").alias("violation"))
         .write.option("compression", "zstd").parquet(f"{folder}/rule={name}/sign={sign}"))

    for name in earlier:
        earlier[name], later[name]
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, [(name, tables, sign) for name in SUITE_RULES for tables, sign in ((earlier, -1), (later, 1))]))
    lines = spark.read.schema("digest binary, violation string, rule string, sign int").parquet(folder)
    moved = checkpointed(lines.groupBy("rule", "digest").agg(F.sum("sign").alias("more")).where("more != 0"))
    near = F.broadcast(moved) if moved.count() <= SENT_ROWS else moved
    return (lines.join(near, ["rule", "digest"]).select("rule", "violation", "more").distinct()
            .select("rule", "violation", F.when(F.col("more") > 0, "appeared").otherwise("resolved").alias("change"),
                    F.abs("more").alias("copies")))


def violation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the whole suite that appeared or were resolved between the two snapshots."""
    return violation_changes_between(tables_of(spark, data_dir), later_tables_of(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views): ids added and removed, with the table's name.
SNAPSHOT_KEYS_SQL = " union all ".join(
    f"select '{name}' as table_name, coalesce(a.id, b.id) as id, "
    f"case when a.id is null then 'added' else 'removed' end as change "
    f"from (select distinct rtrim(id) as id from {name}) a "
    f"full join (select distinct rtrim(id) as id from {LATER}{name}) b on a.id = b.id "
    f"where a.id is null or b.id is null" for name in LATER_TABLES)
