"""Reconciliation operators: stored totals against their detail, parts against wholes.

All of them aggregate *before* joining (partial aggregation runs map-side), so the
shuffle carries one row per group rather than one per detail row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import diff_text, differs


def reconcile_aggregate(detail: DataFrame, stored: DataFrame, keys: Sequence[str],
                        measure: str, on: Sequence[tuple[str, str]],
                        stored_measure: str, computed: str = "computed") -> DataFrame:
    """Sum ``measure`` of ``detail`` by ``keys`` and pair each group with every stored row.

    ``on`` lists (group column, stored column) pairs of the equi-join. Only pairs whose
    computed and stored values are both non-NULL and differ are kept; groups that find
    no stored row are not reported (see :func:`missing_groups` for those).
    """
    groups = detail.groupBy(*keys).agg(F.sum(measure).alias(computed))
    cond = [groups[a] == stored[b] for a, b in on]
    return groups.join(stored, cond, "inner").where(differs(groups[computed], stored[stored_measure]))


def missing_groups(groups: DataFrame, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Groups with no stored row on the ``on`` columns (an anti join; one row per group)."""
    return groups.join(stored.select(*on).distinct(), list(on), "left_anti")


def measure_messages(measures: Sequence[str], left_prefix: str, right_prefix: str) -> list[Column]:
    """Per measure ``'<left> != <right>'`` when both are non-NULL and differ, else ''."""
    return [F.when(differs(F.col(left_prefix + m), F.col(right_prefix + m)),
                   diff_text(F.col(left_prefix + m), F.col(right_prefix + m))).otherwise("").alias(m)
            for m in measures]


def any_message(measures: Sequence[str]) -> Column:
    cond = F.lit(False)
    for m in measures:
        cond = cond | (F.col(m) != "")
    return cond


def any_difference(measures: Sequence[str], left_prefix: str, right_prefix: str) -> Column:
    cond = F.lit(False)
    for m in measures:
        cond = cond | differs(F.col(left_prefix + m), F.col(right_prefix + m))
    return cond


def unpivot_differences(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                        left_prefix: str, right_prefix: str, left_name: str,
                        right_name: str) -> DataFrame:
    """Long form of a two-sided measure comparison: one row per differing measure.

    Uses one ``inline`` of an array of structs (a single projection, no shuffle); the
    ``measure`` column holds the measure's name.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"),
                               F.col(left_prefix + m).alias(left_name),
                               F.col(right_prefix + m).alias(right_name)) for m in measures])
    long = df.select(*ids, F.inline(pairs))
    return long.where(differs(F.col(left_name), F.col(right_name)))
