"""Small hand-made forecast tables for edge-case tests.

Rows are dicts; unspecified columns are NULL and ``deleted`` defaults to 0. Every
table the caller does not name is empty. The frames go through the same id
trimming as the Parquet loader. All ids, codes and amounts here are made up for
the tests.
"""

from __future__ import annotations

from ledgerlint.sources.parquet import ForecastTables, trim_ids
from ledgerlint.sources.schemas import SCHEMAS, TABLES


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    full = []
    for row in rows:
        unknown = set(row) - set(names)
        if unknown:
            raise KeyError(f"{name}: unknown columns {unknown}")
        values = {"deleted": 0} if "deleted" in names else {}
        values.update(row)
        full.append(tuple(values.get(n) for n in names))
    return trim_ids(spark.createDataFrame(full, schema), name)


def tables(spark, **rows: list[dict]) -> ForecastTables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in TABLES}
    return ForecastTables(spark, "", frames=frames)


def grand(node: str, period: str = "P1", rt: str = "Signings", **values) -> dict:
    row = {"id": f"{node}-{period}-{rt}", "node_id": node, "fdim_date_id": period, "revenue_type": rt,
           "breakout_1_key": "TOTAL", "breakout_2_key": "TOTAL", "breakout_3_key": "TOTAL",
           "breakout_indc": 0, "breakout_group": 0}
    row.update(values)
    return row


def breakout(parent: str, child: str, period: str = "P1", rt: str = "Signings", level: int = 1,
             **values) -> dict:
    row = {"id": f"{parent}-{child}-{period}-{rt}", "node_id": parent, "fdim_date_id": period,
           "revenue_type": rt, "breakout_indc": level, "breakout_group": 1}
    if level == 1:
        row.update(breakout_1_key="NODEID", breakout_1_value=child, breakout_2_key=None,
                   breakout_3_key="TOTAL")
    else:
        row.update(breakout_1_key="SEGMENT", breakout_1_value="ALL", breakout_2_key="NODEID",
                   breakout_2_value=child, breakout_3_key=None)
    row.update(values)
    return row


def parent_node(node_id: str, **values) -> dict:
    row = {"id": node_id, "name": node_id, "default_breakout_1": "NODEID", "worksheet_version": "MANAGER"}
    row.update(values)
    return row
