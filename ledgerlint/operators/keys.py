"""Key-based operators: orphans, reference status, surplus duplicates, latest versions, counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def find_orphans(df: DataFrame, parents: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` with no row in ``parents`` on the (df column, parent column) pairs."""
    cond = [df[a] == parents[b] for a, b in on]
    return df.join(parents, cond, "left_anti")


def row_digest(df: DataFrame) -> Column:
    """A digest of all columns, equal for rows that are exact repeats, so that whole rows need not be shuffled."""
    return F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                           {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))


def reference_status(referring: DataFrame, key: str, targets: DataFrame, target_key: str,
                     deleted: str = "deleted") -> DataFrame:
    """Attach ``status`` to each referring row: 'missing', 'deleted' or NULL when a live target exists.

    Targets are first reduced to one row per key holding whether any copy is live
    (a partial aggregation), so repeated or hot target keys never multiply rows.
    """
    summary = (targets.groupBy(F.col(target_key).alias("_tkey"))
               .agg(F.max(F.when(F.col(deleted) == 0, 1).otherwise(0)).alias("_any_live")))
    joined = referring.join(summary, referring[key] == summary["_tkey"], "left")
    status = (F.when(F.col("_tkey").isNull(), F.lit("missing"))
              .when(F.col("_any_live") == 0, F.lit("deleted")))
    return joined.withColumn("status", status).drop("_tkey", "_any_live")


def surplus_duplicates(df: DataFrame, keys: Sequence[str], order: str,
                       number: str = "row_count") -> DataFrame:
    """(keys, order, number) for every row of a key group after the first in ``order``
    order: a group of n rows yields n - 1 rows numbered 2..n.

    Rows sharing (keys, order) are first counted (a map-side combined aggregate); the
    distinct values are numbered by :func:`number_within_key`, which splits a hot key
    into range slices rather than sorting it in one task, and a value's copies take
    consecutive numbers when expanded again. The group sizes are the data's own.
    """
    keys = list(keys)
    per_value = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = number_within_key(per_value, keys, order, "_copies", "_n")
    numbered = ranked.select(*keys, order, F.explode(F.sequence(
        F.col("_n_from").cast("bigint"), F.col("_n_to").cast("bigint"))).alias(number))
    return numbered.where(F.col(number) > 1)


def latest_by_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per ``key`` (a column or several): the row with the greatest ``version``
    (ties: any one of them).

    A ``max_by`` over a struct of all other columns is an aggregate, so Spark combines
    it map-side before the shuffle; a hot key costs one partial row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    merged = df.groupBy(*keys).agg(F.max_by(packed, F.col(version)).alias("_row"))
    return merged.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def compare_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named frame: the first frame's global count,
    with the others' counts as scalar subqueries (each evaluated once, no join)."""
    (first_name, first), *others = frames.items()
    return first.agg(F.count(F.lit(1)).alias(first_name)).select(
        first_name, *[df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in others])


def sign_word(x: Column, positive: str = "more", negative: str = "fewer") -> Column:
    return F.when(x > 0, positive).when(x < 0, negative).otherwise("")


def number_within_key(df: DataFrame, keys: Sequence[str], order: str, weight: str,
                      number: str = "row_number", slices: int | None = None) -> DataFrame:
    """Running position of each row within its key in ``order`` order, where a row stands
    for ``weight`` consecutive positions; adds ``<number>_from`` and ``<number>_to``.

    A plain window sorts each key in one task, so one hot key becomes one straggler.
    Here rows are range-partitioned on (keys, order), which splits a hot key into
    several slices of bounded size; each slice is numbered locally, and each slice's
    offset is the running total of the slices before it (a small per-(key, slice)
    table). The slices are computed once and checkpointed, since partition borders may fall
    elsewhere when they are computed again. ``order`` must be unique within a key; NULL
    keys form a group.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    sliced = checkpointed(df.repartitionByRange(n, *keys, order).withColumn("_slice", F.spark_partition_id()))
    local = Window.partitionBy(*keys, "_slice").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sliced = sliced.withColumn("_local_to", F.sum(weight).over(local))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_slice_total"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_{k}_of") for k in keys], F.col("_slice").alias("_slice_of"),
                            F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}_of")) for k in keys]
    out = (sliced.join(offsets, [*same_key, F.col("_slice") == F.col("_slice_of")], "inner")
           .drop(*[f"_{k}_of" for k in keys], "_slice_of"))
    to = F.col("_offset") + F.col("_local_to")
    return (out.withColumn(f"{number}_to", to)
            .withColumn(f"{number}_from", to - F.col(weight) + 1)
            .drop("_slice", "_local_to", "_offset"))
