"""Declared schemas of the forecast tables and the id columns that are right-trimmed on load.

The source database stores many ids as fixed-width, blank-padded strings while the
same id is unpadded elsewhere, so every id column (top-level or nested) loses its
trailing blanks when it is read. Codes such as ``user_type`` or ``brand_version``
keep their stored value; checks trim them where their rules say so.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(18, 0)
S, I = StringType(), IntegerType()

# The sixteen forecast measures of a totals row: seller (s) and manager (m) figures.
MEASURES = ["swon", "ssol", "satr", "skey", "sstr", "snir", "sbest", "sworst",
            "mwon", "msol", "matr", "mkey", "mstr", "mnir", "mbest", "mworst"]


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUDGET_ASSIGNMENT = _struct(("node_id", S), ("primary_assignment", I), ("deleted", I))
NODE_USER = _struct(("assigned_user_id", S), ("user_type", S), ("deleted", I))
MISC = _struct(("id", S), ("channel_id", S), ("deal_size_id", S), ("lio_indc", I), ("deleted", I))

SCHEMAS: dict[str, StructType] = {
    "forecast_totals": _struct(
        ("id", S), ("node_id", S), ("fdim_date_id", S), ("revenue_type", S),
        ("breakout_1_key", S), ("breakout_1_value", S), ("breakout_2_key", S),
        ("breakout_2_value", S), ("breakout_3_key", S), ("breakout_3_value", S),
        ("breakout_indc", I), ("breakout_group", I), ("budget_amount", MONEY),
        ("target_amount", MONEY), *[(m, MONEY) for m in MEASURES], ("deleted", I),
        ("date_modified", TimestampNTZType())),
    "forecast_nodes": _struct(
        ("id", S), ("name", S), ("default_breakout_1", S), ("default_breakout_2", S),
        ("forecasting_role", S), ("brand_version", S), ("worksheet_version", S),
        ("deleted", I), ("users", ArrayType(NODE_USER, True)),
        ("date_modified", TimestampNTZType())),
    "node_domain": _struct(("node_id", S), ("domain_value", S), ("deleted", I)),
    "fdim_date": _struct(("id", S), ("cal_year", I), ("cal_quarter", I),
                         ("start_date", DateType()), ("end_date", DateType()), ("deleted", I)),
    "financials": _struct(
        ("id", S), ("year", I), ("quarter", I), ("revenue_type", S), ("amount", MONEY),
        ("deleted", I), ("budget_assignments", ArrayType(BUDGET_ASSIGNMENT, True)),
        ("date_modified", TimestampNTZType())),
    "targets": _struct(("id", S), ("node_id", S), ("timeperiod_id", S), ("revenue_type", S),
                       ("amount", MONEY), ("deleted", I), ("date_modified", TimestampNTZType())),
    "opportunities": _struct(("id", S), ("name", S), ("assigned_bp_id", S), ("sales_stage", S),
                             ("deleted", I), ("date_modified", TimestampNTZType())),
    "revenue_line_items": _struct(
        ("id", S), ("opportunity_id", S), ("assigned_user_id", S), ("level15", S),
        ("amount", MONEY), ("deleted", I), ("date_modified", TimestampNTZType())),
    "roadmaps": _struct(("id", S), ("rli_id", S), ("opportunity_id", S), ("deleted", I),
                        ("date_modified", TimestampNTZType())),
    "fdim_roadmap": _struct(("id", S), ("roadmap_id", S), ("rli_id", S), ("opportunity_id", S),
                            ("deleted", I)),
    "forecast_roadmap": _struct(
        ("id", S), ("fdim_roadmap_id", S), ("fdim_misc_id", S), ("misc", MISC),
        ("revenue_type", S), ("fact_type", I), ("manager_roadmap_id", S),
        ("seller_amount_usd", MONEY), ("manager_amount_usd", MONEY), ("deleted", I),
        ("date_modified", TimestampNTZType())),
    "deal_size_attr": _struct(("level15", S), ("revenue_type", S), ("group_id", S)),
}

TABLES = list(SCHEMAS)

# Top-level id columns per table; they are right-trimmed on load.
ID_COLUMNS: dict[str, list[str]] = {
    "forecast_totals": ["id", "node_id", "fdim_date_id"],
    "forecast_nodes": ["id"],
    "node_domain": ["node_id", "domain_value"],
    "fdim_date": ["id"],
    "financials": ["id"],
    "targets": ["id", "node_id", "timeperiod_id"],
    "opportunities": ["id"],
    "revenue_line_items": ["id", "opportunity_id", "assigned_user_id"],
    "roadmaps": ["id", "rli_id", "opportunity_id"],
    "fdim_roadmap": ["id", "roadmap_id", "rli_id", "opportunity_id"],
    "forecast_roadmap": ["id", "fdim_roadmap_id", "fdim_misc_id", "manager_roadmap_id"],
    "deal_size_attr": [],
}

# Id fields inside nested columns: (column, field) pairs, right-trimmed on load too.
NESTED_ID_FIELDS: dict[str, list[tuple[str, str]]] = {
    "forecast_nodes": [("users", "assigned_user_id")],
    "financials": [("budget_assignments", "node_id")],
    "forecast_roadmap": [("misc", "id")],
}

# Tables that grow with the data; the others have a fixed size and may be broadcast.
FIXED_SIZE_TABLES = {"fdim_date", "deal_size_attr"}
