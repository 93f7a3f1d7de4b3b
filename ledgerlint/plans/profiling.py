"""Table-level reports: loading, column profiles, repeated rows and cheap estimates.

Each report computes all of a table's figures in one aggregation pass and then
unpivots the single result row, so a table is scanned once per report whatever its
number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from ..operators.keys import row_digest
from ..sources.parquet import raw_tables_of, tables_of
from ..sources.schemas import SCHEMAS, TABLES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _kind(dtype) -> str:
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, (ArrayType, StructType, MapType)):
        return "nested"
    return "scalar"


def column_profile_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Per (table, top-level column): rows, NULLs, blank and padded strings, exact distinct
    values and the longest string, over the values exactly as stored.

    Every row is unpivoted into one entry per column (value rendered as a string,
    which keeps distinct values distinct for strings, integers, decimals, dates and
    timestamps), and all tables are profiled by a single grouped aggregation with one
    exact distinct count, so there is one shuffle however many columns there are.
    """
    frames = []
    for name, df in raw.items():
        entries = []
        for field in df.schema.fields:
            col, kind = F.col(f"`{field.name}`"), _kind(field.dataType)
            entries.append(F.struct(
                F.lit(field.name).alias("column_name"), F.lit(kind).alias("kind"),
                col.isNull().alias("is_null"),
                (col.cast("string") if kind != "nested" else F.lit(None).cast("string")).alias("value")))
        frames.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    cells = _union_all(frames)
    is_str = F.col("kind") == "string"
    g = cells.groupBy("table_name", "column_name", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("is_null").cast("long")).alias("nulls"),
        F.sum(F.when(is_str, (F.trim("value") == "").cast("long"))).alias("blanks"),
        F.sum(F.when(is_str, F.col("value").endswith(" ").cast("long"))).alias("padded"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.when(is_str, F.length("value"))).alias("max_length"))
    string, nested = F.col("kind") == "string", F.col("kind") == "nested"
    # Columns of empty tables have no cells, so all columns are named here.
    names = g.sparkSession.createDataFrame([(name, field.name, _kind(field.dataType)) for name, df in raw.items() for field in df.schema.fields],
                                           "table_name string, column_name string, kind string")
    return names.join(g, names.columns, "left").select(
        "table_name", "column_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.when(string, F.coalesce(F.col("blanks"), F.lit(0))).alias("blanks"),
        F.when(string, F.coalesce(F.col("padded"), F.lit(0))).alias("padded"),
        F.when(~nested, F.coalesce("distinct_values", F.lit(0))).alias("distinct_values"),
        F.when(string, F.col("max_length")).cast("int").alias("max_length"))


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = raw_tables_of(spark, data_dir)
    return {name: raw[name] for name in TABLES}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile_check(raw_tables(spark, data_dir))


def duplicate_rows_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows, repeated rows, first-column values on several
    rows and first-column values carried by different whole rows.

    One chain per table: rows are grouped by a digest (map-side combined, so whole rows are not shuffled), those groups are grouped again by the first column (NULL forming a
    group that no id figure counts), and one global aggregate reads the figures off.
    """
    frames = []
    for name, df in raw.items():
        first = F.col(f"`{df.columns[0]}`")
        rows = df.groupBy(first.alias("_id"), row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
        per_id = rows.groupBy("_id").agg(
            F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        is_id = F.col("_id").isNotNull()
        frames.append(per_id.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).alias("distinct_rows"),
            F.coalesce(F.sum((is_id & (F.col("_rows") > 1)).cast("long")), F.lit(0)).alias("repeated_ids"),
            F.coalesce(F.sum((is_id & (F.col("_versions") > 1)).cast("long")), F.lit(0))
            .alias("conflicting_ids"))
            .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                    F.col("repeated_ids").cast("bigint").alias("repeated_ids"),
                    F.col("conflicting_ids").cast("bigint").alias("conflicting_ids")))
    return _union_all(frames)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows_check(raw_tables(spark, data_dir))


def load_forecast_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table with its declared schema (verified against the files), trim its
    ids, register it as a view under its own name, and report rows, live rows and
    repeated rows (whole rows compared after trimming).

    Each table is read once: rows are grouped by a digest with their copy counts (combined
    map-side), and one global aggregate over the groups gives all three figures.
    """
    t = tables_of(spark, data_dir, verify=True)
    t.register()
    frames = []
    for name in TABLES:
        df = t[name]
        deleted = F.col("deleted") if "deleted" in df.columns else F.lit(None).cast("int")
        groups = df.groupBy(row_digest(df).alias("_row"), deleted.alias("deleted")).agg(F.count(F.lit(1)).alias("_c"))
        live = (F.sum(F.when(F.col("deleted") == 0, F.col("_c")).otherwise(0)) if "deleted" in df.columns
                else F.lit(None))
        frames.append(groups.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).alias("rows"),
            live.cast("bigint").alias("live_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
                    "live_rows", (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows")))
    return _union_all(frames)


def approx_distinct_ids(spark: SparkSession, data_dir: str, lg_nominal: int = 14) -> DataFrame:
    """Estimated distinct first-column ids (trailing blanks removed) of every table.

    Each table's ids feed a theta sketch, which keeps at most 2^lg_nominal hashes: it is
    exact below that many ids and has a relative standard error of about
    1 / sqrt(2^lg_nominal), 0.8% at the default, above. Sketches merge map-side into one
    small binary buffer per task, so no id is shuffled.
    """
    loaded = tables_of(spark, data_dir)
    return _union_all([
        df.agg(F.theta_sketch_estimate(F.theta_sketch_agg(F.rtrim(F.col(f"`{df.columns[0]}`")), lg_nominal)).alias("n"))
        .select(F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).cast("bigint").alias("estimate"),
                F.lit(5).alias("exact_bound_pct"))
        for name, df in ((name, loaded[name]) for name in TABLES)])


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of live seller forecast amounts per revenue type.

    ``percentile_approx`` keeps a bounded summary per group (rank error 1/accuracy),
    merged map-side; NULL revenue types form their own group.
    """
    f = tables_of(spark, data_dir)["forecast_roadmap"].where(
        (F.col("deleted") == 0) & (F.col("fact_type") == 1) & F.col("seller_amount_usd").isNotNull())
    qs = [0.5, 0.9, 0.99]
    g = f.groupBy("revenue_type").agg(
        F.percentile_approx("seller_amount_usd", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("amount"))
    return g.select("revenue_type", F.inline(pairs)).select(
        "revenue_type", F.col("q").cast("double").alias("q"),
        F.col("amount").cast("decimal(18,0)").alias("amount"))


def approx_heavy_nodes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Nodes holding at least ``share`` of all forecast_totals rows, with their row counts.

    Per-node counts are combined map-side before the shuffle, so the count is exact at
    the cost of one row per node and task; the total is a scalar subquery over the same
    aggregate (its shuffle is reused), evaluated once.
    """
    ft = tables_of(spark, data_dir)["forecast_totals"]
    per_node = ft.groupBy("node_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = per_node.agg(F.sum("estimated_rows")).scalar()
    return (per_node.where(F.col("estimated_rows") >= total * share)
            .select("node_id", "estimated_rows"))




# Reference SQL (DuckDB, raw tables as views) for the reports that SQL can state exactly.
APPROX_HEAVY_NODES_SQL = """
with c as (select rtrim(node_id) as node_id, count(*) as estimated_rows from forecast_totals group by 1)
select * from c where estimated_rows >= 0.01 * (select count(*) from forecast_totals)
"""


def _duplicate_rows_sql(table: str, first: str) -> str:
    return f"""
select '{table}' as table_name, (select count(*) from {table}) as rows,
  (select count(*) from (select distinct * from {table})) as distinct_rows,
  (select count(*) from {table}) - (select count(*) from (select distinct * from {table})) as repeated_rows,
  (select count(*) from (select {first} from {table} where {first} is not null
                         group by {first} having count(*) > 1)) as repeated_ids,
  (select count(*) from (select {first} from (select distinct * from {table})
                         where {first} is not null group by {first} having count(*) > 1)) as conflicting_ids
"""


DUPLICATE_ROWS_REPORT_SQL = " union all ".join(
    _duplicate_rows_sql(name, SCHEMAS[name].fields[0].name) for name in TABLES)
