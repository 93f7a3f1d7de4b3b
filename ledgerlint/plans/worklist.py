"""Routing violations to the users who can mend them.

A violation concerns a line item or a node. The line item's assigned user, or the node's
live owners, find it on their worklist; violations that nobody owns are listed under NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import live, not_blank
from ..session import new_work_dir
from ..sources.jsonl import json_lines
from ..sources.parquet import tables_of
from .common import Tables
from .suite import SUITE_RULES

#: The column that names each rule's line item.
LINE_ITEM_RULES = {"roadmap_channel": "rli_id", "dealsize_seller": "lio_rli_id", "dealsize_manager": "rli_id",
                   "dealsize_unassigned": "rli_id"}
#: Rules whose violations concern no single record.
GLOBAL_RULES = {"roadmap_counts"}


def responsible_users(t: Tables) -> DataFrame:
    """(kind, subject, user_id): the distinct users responsible for each line item and node."""
    items = t["revenue_line_items"].where(live()).select(
        F.lit("line item").alias("kind"), F.col("id").alias("subject"), F.col("assigned_user_id").alias("user_id"))
    owners = (t["forecast_nodes"].where(live()).select("id", F.explode("users").alias("user"))
              .where((F.col("user.deleted") == 0) & (F.trim("user.user_type") == "OWNER"))
              .select(F.lit("node"), "id", "user.assigned_user_id"))
    return items.union(owners).where(not_blank("user_id")).distinct()


def _subject(name: str, violations: DataFrame, t: Tables) -> tuple[DataFrame, str, Column]:
    """A rule's violations with the kind and id of what each one concerns."""
    if name in LINE_ITEM_RULES:
        return violations, "line item", F.col(LINE_ITEM_RULES[name])
    if name == "target_duplicates":
        nodes = t["targets"].where(live()).groupBy("id").agg(F.min("node_id").alias("_node"))
        return violations.join(nodes, "id", "left"), "node", F.col("_node")
    if name == "budget_overall":
        return violations, "node", F.regexp_replace("node_id", r"^\* ", "")
    return violations, "node", F.col("node_id")


def routed_violations(t: Tables) -> DataFrame:
    """(user_id, rule, violation) for every violation and each user responsible for it."""
    parts = []
    for name, rule in SUITE_RULES.items():
        if name in GLOBAL_RULES:
            continue
        violations = rule(t)
        rows, kind, subject = _subject(name, violations, t)
        # The line is made of the rule's own columns; the subject travels beside it.
        line = json_lines(rows.select(F.struct(*violations.columns).alias("violation"), subject.alias("subject")))
        parts.append(line.select(F.lit(name).alias("rule"), F.lit(kind).alias("kind"),
                                 F.rtrim(F.get_json_object("line", "$.subject")).alias("subject"),
                                 F.get_json_object("line", "$.violation").alias("violation")))
    found = reduce(DataFrame.unionByName, parts)
    return found.join(responsible_users(t), ["kind", "subject"], "left").select("user_id", "rule", "violation")


def write_worklists(t: Tables, path: str) -> None:
    """One JSON line per user and violation, in a folder per rule."""
    (routed_violations(t).select("rule", F.to_json(F.struct("user_id", "rule", "violation"),
                                                   {"ignoreNullFields": "false"}).alias("value"))
     .write.partitionBy("rule").text(path))


def violation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every user's worklist, and count it per user and rule."""
    path = new_work_dir(spark, "worklists")
    write_worklists(tables_of(spark, data_dir), path)
    lines = spark.read.schema("user_id string, rule string").json(path)
    return lines.groupBy("user_id", "rule").agg(F.count(F.lit(1)).alias("violations"))
