"""Recomputing the stored forecast rollup bottom-up: leaves' grand totals, the breakouts that copy
them, and the grand totals that sum those breakouts, level by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import breakout_child, is_grand_total, live, node_breakout, node_breakout_level1
from ..operators.graph import ancestor_closure, cyclic_part
from ..session import checkpointed, new_work_dir
from ..sources.parquet import read_raw, trim_ids
from ..sources.schemas import MEASURES

PLACE = ["fdim_date_id", "revenue_type", "node_id"]
SUM = "decimal(28,0)"


def _on_cycles(parts: DataFrame) -> DataFrame:
    """The places (period, revenue type, node) that level-1 breakouts lead back to. Places are
    only followed along edges between nodes that lie on a cycle in any period."""
    suspects = cyclic_part(parts.select(F.col("node_id").alias("parent"), "child"))
    edges = parts.join(suspects.select(F.col("parent").alias("node_id"), "child"), ["node_id", "child"], "left_semi")
    closure = ancestor_closure(edges.select(
        F.struct(*PLACE).alias("parent"), F.struct("fdim_date_id", "revenue_type", F.col("child").alias("node_id")).alias("child")))
    return closure.where(F.col("node") == F.col("ancestor")).select("node.*")


def _only(measure: str) -> Column:
    """The only non-NULL value of a group, or NULL."""
    return F.when(F.min(measure) == F.max(measure), F.min(measure)).cast(SUM)


def right_measures(totals: DataFrame) -> DataFrame:
    """(about, period, kind, child, right_<measure>...) from ``totals`` with trimmed ids: what grand
    totals of the node ``about`` should hold (``child`` false), and breakouts about it (true). NULL
    where stored values stay.

    Every round hands the grand totals one level up, until none changes: as many rounds as the
    hierarchy has levels. Grand totals on cycles keep their values, so this ends.
    """
    rows = totals.where(live() & F.col("node_id").isNotNull()).dropDuplicates(["id"])
    parts = checkpointed(rows.where(node_breakout_level1()).withColumn("child", F.rtrim(breakout_child()))
                         .select(*PLACE, "child", *MEASURES))
    cyclic = _on_cycles(parts.where("child is not null")).withColumn("cyclic", F.lit(True))
    own = (rows.where(is_grand_total()).groupBy(*PLACE).agg(*[_only(m).alias(f"own_{m}") for m in MEASURES])
           .join(cyclic, PLACE, "left"))
    state = checkpointed(own.select("*", *[F.col(f"own_{m}").alias(m) for m in MEASURES],
                                    *[F.lit(None).cast(SUM).alias(f"sum_{m}") for m in MEASURES]))
    while True:
        below = state.select("fdim_date_id", "revenue_type", F.col("node_id").alias("child"),
                             *[F.col(m).alias(f"below_{m}") for m in MEASURES])
        sums = (parts.join(below, ["fdim_date_id", "revenue_type", "child"], "left").groupBy(*PLACE)
                .agg(*[F.sum(F.coalesce(f"below_{m}", m)).cast(SUM).alias(f"new_{m}") for m in MEASURES]))
        new = {m: F.when(F.col("cyclic").isNull(), F.col(f"new_{m}")) for m in MEASURES}
        before = F.struct(*MEASURES).alias("before")
        state = checkpointed(state.select(*PLACE, "cyclic", *[f"own_{m}" for m in MEASURES], before).join(sums, PLACE, "left").select(
            *PLACE, "cyclic", *[f"own_{m}" for m in MEASURES], "before",
            *[F.coalesce(new[m], f"own_{m}").alias(m) for m in MEASURES], *[new[m].alias(f"sum_{m}") for m in MEASURES]))
        if state.where(~F.col("before").eqNullSafe(F.struct(*MEASURES))).isEmpty():
            break
    place = [F.col("node_id").alias("about"), F.col("fdim_date_id").alias("period"), F.col("revenue_type").alias("kind")]
    return (state.select(*place, F.lit(False).alias("child"), *[F.col(f"sum_{m}").alias(f"right_{m}") for m in MEASURES])
            .union(state.select(*place, F.lit(True), *MEASURES)))


def repair_forecast_rollup(totals: DataFrame, path: str) -> DataFrame:
    """Write ``totals`` (as stored) to ``path`` with corrected measures, all else unchanged, and return
    one row per id and measure that changed. A second repair changes nothing.

    A breakout takes the value of its child's grand total, unless that has none or several. A grand
    total takes the sum of its node's level-1 breakouts, unless it has none or lies on a cycle.
    """
    is_total = F.coalesce(live() & is_grand_total(), F.lit(False))
    is_part = F.coalesce(live() & node_breakout(), F.lit(False)) & ~is_total
    rows = totals.withColumn("child_node_id", F.when(is_part, F.rtrim(breakout_child())))
    right = right_measures(trim_ids(totals, "forecast_totals"))
    about = F.when(is_total, F.rtrim("node_id")).otherwise(F.col("child_node_id"))
    found = rows.join(right, (about == right["about"]) & (F.rtrim("fdim_date_id") == right["period"])
                      & (F.col("revenue_type") == right["kind"]) & (is_part == right["child"]), "left")
    held = [F.coalesce(f"right_{m}", m) for m in MEASURES]
    (found.withColumns({m: v.cast(totals.schema[m].dataType) for m, v in zip(MEASURES, held)})
     .select(*totals.columns).write.parquet(path))
    changes = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("stored_value"), v.cast(SUM).alias("right_value"))
                        for m, v in zip(MEASURES, held)])
    return (found.select(F.rtrim("id").alias("id"), F.rtrim("node_id").alias("node_id"), "child_node_id",
                         F.rtrim("fdim_date_id").alias("fdim_date_id"), "revenue_type", F.explode(changes).alias("change"))
            .select("*", "change.*").drop("change").where(~F.col("stored_value").eqNullSafe(F.col("right_value")))
            .dropDuplicates(["id", "measure"]))


def forecast_rollup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored forecast rollup into a new totals table; list every measure that changed."""
    path = f"{new_work_dir(spark, 'repaired')}/forecast_totals.parquet"
    return repair_forecast_rollup(read_raw(spark, data_dir, "forecast_totals"), path)
