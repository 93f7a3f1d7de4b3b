"""What columns hold, whatever their table: references between columns, and drift between two snapshots.

Both jobs break every table into cells, one per column and value, count equal cells before they are shuffled, and
then work on distinct values. Fields of structs and of list entries are columns of their own, named ``column.field``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, IntegralType, StringType, StructType,
                               TimestampNTZType, TimestampType)

from ..functions.columns import not_blank
from ..operators.keys import row_digest
from ..session import checkpointed
from ..sources.parquet import raw_tables_of, table_path
from ..sources.schemas import SCHEMAS
from .common import Tables
from .snapshots import LATER, LATER_TABLES

#: A column refers to another one that holds at least this share of its values.
HELD_PERCENT = 95


def _field(name: str) -> Callable[[Column], Column]:
    return lambda entry: entry[name]


def _text_cell(column: str) -> Callable[[Column], Column]:
    return lambda v: F.struct(F.lit(column).alias("column"), F.rtrim(v).alias("value"))


def leaf_columns(schema: StructType) -> list[tuple[str, DataType, Column]]:
    """(name, type, values of one row as an array) for every column without fields. A NULL struct has NULL fields;
    a list has one value per entry, a NULL list none."""
    found = []
    for field in schema.fields:
        col, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, StructType):
            found += [(f"{field.name}.{f.name}", f.dataType, F.array(col[f.name])) for f in kind.fields]
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            found += [(f"{field.name}.{f.name}", f.dataType, F.coalesce(F.transform(col, _field(f.name)), F.array()))
                      for f in kind.elementType.fields]
        else:
            found.append((field.name, kind, F.array(col)))
    return found


def discover_references(t: Tables) -> DataFrame:
    """(from_column, to_column, distinct_values, found) for each text column whose values are nearly all in another one that
    identifies rows: a column with values of which none stands in two different rows."""
    parts = []
    for name in t:
        texts = [F.transform(values, _text_cell(f"{name}.{column}")) for column, kind, values in leaf_columns(t[name].schema) if isinstance(kind, StringType)]
        parts.append(t[name].select(row_digest(t[name]).alias("row"), F.inline(F.concat(*texts))))
    cells = reduce(DataFrame.union, parts).where(not_blank("value"))
    values = checkpointed(cells.groupBy("column", "value").agg((F.min("row") != F.max("row")).alias("repeated")))
    columns = values.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"), F.max("repeated").alias("repeated"))
    # One row per column of the schema, so it may be broadcast.
    identifiers = F.broadcast(columns.where("not repeated").select(F.col("column").alias("to_column")))
    holders = values.groupBy("value").agg(F.collect_list("column").alias("columns"))
    pairs = (holders.select("columns", F.explode("columns").alias("to_column")).join(identifiers, "to_column")
             .select("to_column", F.explode("columns").alias("from_column")).where("from_column != to_column")
             .groupBy("from_column", "to_column").agg(F.count(F.lit(1)).alias("found")))
    return (pairs.join(F.broadcast(columns.select(F.col("column").alias("from_column"), "distinct_values")), "from_column")
            .where(100 * F.col("found") >= HELD_PERCENT * F.col("distinct_values"))
            .select("from_column", "to_column", "distinct_values", "found"))


def reference_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The references between all text columns of the forecast tables, found from their values alone."""
    return discover_references(raw_tables_of(spark, data_dir))


def _kind(kind: DataType) -> str:
    """The simplest type that holds every value of ``kind`` in its order."""
    if isinstance(kind, StringType):
        return "string"
    short = isinstance(kind, DecimalType) and kind.scale == 0 and kind.precision <= 18
    whole = short or isinstance(kind, (BooleanType, IntegralType, DateType, TimestampType, TimestampNTZType))
    return "bigint" if whole else "decimal(38,6)"


def _plain(value: Column, kind: DataType) -> Column:
    """``value`` as the type that :func:`_kind` names."""
    if isinstance(kind, StringType):
        return F.rtrim(value)
    if isinstance(kind, DateType):
        return F.unix_date(value).cast("bigint")
    if isinstance(kind, TimestampType):
        return F.unix_micros(value)
    if isinstance(kind, TimestampNTZType):  # seconds since a fixed day, whatever the session's time zone
        since = (value - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
        return (since.cast("decimal(18,6)") * 1_000_000).cast("bigint")
    return value.cast(_kind(kind))


def _flat(df: DataFrame) -> list[DataFrame]:
    """The columns of ``df`` without lists, and the entries of each list, so that each row has one value per column."""
    lists = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    single = [F.col(f"`{c}`") for c in df.columns if c not in lists]
    return [df.select(*single)] * bool(single) + [df.select(F.explode(F.col(f"`{c}`")).alias(c)) for c in lists]


def _both_sides(parts: list[tuple[int, DataFrame]], *counts: str) -> DataFrame:
    """The union of (is it the later version, rows), with each count in a column of its own side."""
    side = lambda c, later, own: (F.col(c) if later == own else F.lit(0).cast("bigint")).alias(f"{c}_{('earlier', 'later')[own]}")
    return reduce(DataFrame.union, [df.select(*[c for c in df.columns if c not in counts], *[side(c, later, own) for c in counts for own in (0, 1)])
                                    for later, df in parts])


def _largest_gap(values: DataFrame) -> DataFrame:
    """(column, new_values, apart): the largest difference of cumulative counts, each scaled by the other side's size.

    Values are sorted in slices of about equal size. A slice is reduced to its sums and to the extremes of its running
    difference, so only these are put in order over the whole column.
    """
    n = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    running = Window.partitionBy("column", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = ["column", "some_earlier", "some_later"]
    slices = (values.repartitionByRange(n, "column", "value").withColumn("slice", F.spark_partition_id())
              .withColumns({"e": F.sum("n_earlier").over(running), "l": F.sum("n_later").over(running)})
              .groupBy(*sizes, "slice").agg(F.max(_apart("e", "l")).alias("high"), F.min(_apart("e", "l")).alias("low"), F.max("e").alias("e"),
                                            F.max("l").alias("l"), F.count_if(F.col("n_earlier") == 0).alias("new_values")))
    before = Window.partitionBy("column").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(_apart("e", "l")).over(before), F.lit(0))
    return (slices.withColumn("start", start).groupBy("column").agg(
        F.sum("new_values").alias("new_values"),
        F.max(F.greatest(F.abs(F.col("start") + F.col("high")), F.abs(F.col("start") + F.col("low")))).cast("double").alias("apart")))


def _apart(earlier: str, later: str) -> Column:
    """The difference of two shares as a whole number: both counts are scaled by the other side's size."""
    big = lambda c: F.col(c).cast("decimal(19,0)")
    return big(earlier) * big("some_later") - big(later) * big("some_earlier")


def drift(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """How far each column's values moved between two versions of a table, given as name -> (earlier, later).

    Columns: the share of NULLs on both sides, ``new_values`` (distinct values that only the later version has) and
    ``distance`` between the values' distributions: half the summed difference of shares for text, the largest difference of
    cumulative shares for other types. A share or distance without values to compare is NULL.
    """
    numbers: dict[tuple[str, str], str] = {}  # short names, since each value travels with its column's
    sizes, cells = [], {}
    for table, both in pairs.items():
        for later, df in enumerate(both):
            for rows in _flat(df):
                leaves = [(numbers.setdefault((table, name), str(len(numbers))), kind, values[0]) for name, kind, values in leaf_columns(rows.schema)]
                counts = rows.agg(F.count(F.lit(1)).alias("all"), *[F.count(value).alias(number) for number, _, value in leaves])
                sizes.append((later, counts.unpivot("all", [number for number, _, _ in leaves], "column", "some").select("column", "all", "some")))
                for wanted in {_kind(kind) for _, kind, _ in leaves}:
                    same = rows.select(*[_plain(value, kind).alias(number) for number, kind, value in leaves if _kind(kind) == wanted])
                    long = same.unpivot([], same.columns, "column", "value").where("value is not null")
                    cells.setdefault(wanted, []).append((later, long.withColumn("n", F.lit(1).cast("bigint"))))
    # One row per column of the schema, so it may be broadcast.
    totals = checkpointed(_both_sides(sizes, "all", "some").groupBy("column").agg(
        *[F.sum(f"{c}_{side}").alias(f"{c}_{side}") for c in ("all", "some") for side in ("earlier", "later")]))
    some = F.broadcast(totals.select("column", "some_earlier", "some_later"))
    moved = []
    for kind, parts in cells.items():
        values = _both_sides(parts, "n").groupBy("column", "value").agg(*[F.sum(n).alias(n) for n in ("n_earlier", "n_later")])
        if kind == "string":
            # Most values are found equally often, so few pairs of counts are left to compare.
            alike = values.groupBy("column", "n_earlier", "n_later").agg(F.count(F.lit(1)).alias("values")).join(some, "column")
            moved.append(alike.groupBy("column").agg(
                F.sum(F.when(F.col("n_earlier") == 0, F.col("values")).otherwise(0)).alias("new_values"),
                (F.sum(F.abs(_apart("n_earlier", "n_later")) * F.col("values")).cast("double") / 2).alias("apart")))
        else:
            moved.append(_largest_gap(values.join(some, "column")))
    names = [(number, table, name) for (table, name), number in numbers.items()]
    share = lambda side: F.round(1 - F.col(f"some_{side}") / F.nullif(F.col(f"all_{side}"), F.lit(0)), 6)
    whole = F.nullif(F.col("some_earlier").cast("double") * F.col("some_later"), F.lit(0.0))
    return (totals.sparkSession.createDataFrame(names, "column string, table_name string, column_name string").join(totals, "column", "left")
            .join(reduce(DataFrame.union, moved), "column", "left")
            .select("table_name", "column_name", share("earlier").alias("earlier_null_share"), share("later").alias("later_null_share"),
                    F.coalesce("new_values", F.lit(0)).alias("new_values"), F.round(F.col("apart") / whole, 6).alias("distance")))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift of every table that was delivered twice."""
    t = raw_tables_of(spark, data_dir)
    return drift({name: (t[name], spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, LATER + name))) for name in LATER_TABLES})
