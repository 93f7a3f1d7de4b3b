"""Column helpers shared by the checks: liveness, blanks, breakout slices and messages.

All helpers return ``Column`` expressions built from ``pyspark.sql.functions`` so that
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "TOTAL"
NODEID = "NODEID"


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def live(name: str | Column = "deleted") -> Column:
    """A row is live when its soft-delete flag is 0."""
    return c(name) == 0


def rtrim_id(name: str | Column) -> Column:
    """Remove trailing blanks from a fixed-width id."""
    return F.rtrim(c(name))


def blank(name: str | Column) -> Column:
    """NULL, empty and blank-only strings alike: ``TRIM(NVL(x, '')) = ''``."""
    return F.trim(F.coalesce(c(name), F.lit(""))) == ""


def not_blank(name: str | Column) -> Column:
    return ~blank(name)


def empty_or_null(name: str | Column) -> Column:
    """``NVL(x, '') = ''``: NULL or the empty string (blanks are not empty)."""
    return F.coalesce(c(name), F.lit("")) == ""


def trimmed(name: str | Column) -> Column:
    """Trimmed value with NULL read as ''."""
    return F.trim(F.coalesce(c(name), F.lit("")))


def is_grand_total(prefix: str = "") -> Column:
    """Totals row whose three breakout keys are all 'TOTAL' (NULL keys do not qualify)."""
    return ((F.col(f"{prefix}breakout_1_key") == TOTAL)
            & (F.col(f"{prefix}breakout_2_key") == TOTAL)
            & (F.col(f"{prefix}breakout_3_key") == TOTAL))


def total_or_null(name: str) -> Column:
    return (F.col(name) == TOTAL) | F.col(name).isNull()


def node_breakout_level1() -> Column:
    """Level-1 node breakout: key 1 names the child, keys 2 and 3 are 'TOTAL' or NULL."""
    return ((F.col("breakout_indc") == 1) & (F.col("breakout_group") == 1)
            & (F.col("breakout_1_key") == NODEID)
            & total_or_null("breakout_2_key") & total_or_null("breakout_3_key"))


def node_breakout_level2() -> Column:
    """Level-2 node breakout: key 2 names the child, key 3 is 'TOTAL' or NULL."""
    return ((F.col("breakout_indc") == 2) & (F.col("breakout_group") == 1)
            & (F.col("breakout_2_key") == NODEID) & total_or_null("breakout_3_key"))


def node_breakout() -> Column:
    return node_breakout_level1() | node_breakout_level2()


def breakout_child() -> Column:
    """The child node a node-breakout row is about (value 1 at level 1, else value 2)."""
    return F.when(F.col("breakout_indc") == 1, F.col("breakout_1_value")).otherwise(
        F.col("breakout_2_value"))


def num_text(x: str | Column) -> Column:
    """A number as plain digits with a leading '-' when negative (integers and decimals)."""
    return c(x).cast("string")


def diff_text(left: str | Column, right: str | Column, sep: str = " != ") -> Column:
    """``'<left> != <right>'``; NULL when either side is NULL."""
    return F.concat(num_text(left), F.lit(sep), num_text(right))


def diff_delta_text(left: str | Column, right: str | Column, delta: Column) -> Column:
    """``'<left> != <right> ... <delta>'``."""
    return F.concat(num_text(left), F.lit(" != "), num_text(right), F.lit(" ... "),
                    num_text(delta))


def marker(x: str | Column) -> Column:
    """Prefix ``'* '`` to a context value that agrees on both sides."""
    return F.concat(F.lit("* "), c(x).cast("string"))


def record_token(table: str, id_col: str | Column) -> Column:
    """A ``'<table>,<id>'`` pointer to the offending record."""
    return F.concat(F.lit(f"{table},"), F.trim(c(id_col)))


def differs(a: str | Column, b: str | Column) -> Column:
    """Three-valued inequality: NULL on either side is not a difference."""
    return c(a).isNotNull() & c(b).isNotNull() & (c(a) != c(b))


def sorted_join(values: Column, sep: str = ",") -> Column:
    """Distinct values of an array ascending, joined by ``sep`` ('' when empty)."""
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(values)), sep), F.lit(""))
