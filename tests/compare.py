"""Bag comparison of a Spark result with rows from the DuckDB oracle."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_bag(df, con, sql: str) -> int:
    got, want = spark_bag(df), duck_bag(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"spark has {sum(got.values())} rows, oracle {sum(want.values())}; "
                             f"only in spark: {extra}; only in oracle: {missing}")
    return sum(got.values())
