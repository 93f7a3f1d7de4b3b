"""Referential-integrity, calendar and ownership checks behind the main reconciliations.

These explain *why* a reconciliation drops or multiplies rows: dangling references,
soft-deleted targets, duplicate calendar rows, nodes without owners, late rows.
Each one aggregates per key before joining, so hot keys (the catch-all node, the
global opportunity, the system user) cost one row per task rather than one per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_grand_total, live, not_blank, sorted_join, trimmed
from ..operators.keys import reference_status
from ..sources.parquet import tables_of
from .common import Tables
from .roadmap import owner_links

# (name, referring table, referring column or (array column, field), target table, target column)
REFERENCES = [
    ("roadmaps.rli_id->revenue_line_items.id", "roadmaps", "rli_id", "revenue_line_items", "id"),
    ("roadmaps.opportunity_id->opportunities.id", "roadmaps", "opportunity_id", "opportunities", "id"),
    ("revenue_line_items.opportunity_id->opportunities.id", "revenue_line_items", "opportunity_id",
     "opportunities", "id"),
    ("fdim_roadmap.roadmap_id->roadmaps.id", "fdim_roadmap", "roadmap_id", "roadmaps", "id"),
    ("forecast_roadmap.fdim_roadmap_id->fdim_roadmap.id", "forecast_roadmap", "fdim_roadmap_id",
     "fdim_roadmap", "id"),
    ("forecast_roadmap.manager_roadmap_id->forecast_roadmap.id", "forecast_roadmap",
     "manager_roadmap_id", "forecast_roadmap", "id"),
    ("forecast_totals.node_id->forecast_nodes.id", "forecast_totals", "node_id", "forecast_nodes", "id"),
    ("targets.node_id->forecast_nodes.id", "targets", "node_id", "forecast_nodes", "id"),
    ("node_domain.node_id->forecast_nodes.id", "node_domain", "node_id", "forecast_nodes", "id"),
    ("node_domain.domain_value->forecast_nodes.id", "node_domain", "domain_value", "forecast_nodes", "id"),
    ("financials.budget_assignments.node_id->forecast_nodes.id", "financials",
     ("budget_assignments", "node_id"), "forecast_nodes", "id"),
    ("forecast_totals.fdim_date_id->fdim_date.id", "forecast_totals", "fdim_date_id", "fdim_date", "id"),
    ("targets.timeperiod_id->fdim_date.id", "targets", "timeperiod_id", "fdim_date", "id"),
]


def row_references(table: str) -> Column:
    """All references of a row of ``table`` as (reference, target, value), NULL and blank ones included."""
    found = []
    for name, referring, column, target, _ in REFERENCES:
        if referring == table:
            reference = lambda value, name=name, target=target: F.struct(
                F.lit(name).alias("reference"), F.lit(target).alias("target"), F.rtrim(value).alias("value"))
            if isinstance(column, tuple):
                entries = F.filter(F.col(column[0]), lambda e: e["deleted"] == 0)
                found.append(F.coalesce(F.transform(entries, lambda e: reference(e[column[1]])), F.array()))
            else:
                found.append(F.array(reference(F.col(column))))
    return F.concat(*found) if found else F.array().cast("array<struct<reference: string, target: string, value: string>>")


def referential_integrity_summary_check(t: Tables) -> DataFrame:
    """Per reference between forecast tables: live referring rows, and how many point at
    a missing target or at one that is only soft-deleted.

    Each table is read once: its rows give both the ids that they refer to and the id that they have. Equal ones are
    counted before the shuffle, and every id then meets all that refers to it.
    """
    tables = dict.fromkeys(name for _, referring, _, target, _ in REFERENCES for name in (referring, target))
    parts = []
    for name in tables:
        own = (F.struct(F.lit(None).cast("string").alias("reference"), F.lit(name).alias("target"), F.rtrim("id").alias("value"))
               if "id" in t[name].columns else None)
        entries = F.when(live(), row_references(name)).otherwise(F.array())
        parts.append(t[name].select(live().alias("live"), F.inline(F.concat(entries, F.array(own)) if own is not None else entries)))
    cells = reduce(DataFrame.union, parts).where(not_blank("value"))
    referring = F.col("reference").isNotNull()
    ids = (cells.groupBy("target", "value", "reference").agg(F.count(F.lit(1)).alias("n"), F.max("live").alias("live"))
           .groupBy("target", "value").agg(F.collect_list(F.when(referring, F.struct("reference", "n"))).alias("by"),
                                           F.max(F.when(~referring, F.coalesce("live", F.lit(False)))).alias("live")))
    counts = (ids.select("live", F.inline("by")).groupBy("reference").agg(
        F.sum("n").alias("referring"), F.sum(F.when(F.col("live").isNull(), F.col("n"))).alias("missing"),
        F.sum(F.when(~F.col("live"), F.col("n"))).alias("deleted_only")))
    names = counts.sparkSession.createDataFrame([(ref[0],) for ref in REFERENCES], "reference string")
    return names.join(counts, "reference", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("referring", "missing", "deleted_only")])


def referential_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return referential_integrity_summary_check(tables_of(spark, data_dir))


def rli_orphans_check(t: Tables) -> DataFrame:
    """Live line items whose opportunity is missing or only soft-deleted."""
    rli = t["revenue_line_items"].where(live()).dropDuplicates(["id"]).select("id", "opportunity_id")
    s = reference_status(rli, "opportunity_id", t["opportunities"], "id")
    return s.where(F.col("status").isNotNull())


def rli_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return rli_orphans_check(tables_of(spark, data_dir))


def financials_orphan_nodes_check(t: Tables) -> DataFrame:
    """Live budget assignments pointing at nodes that are missing or soft-deleted."""
    f = t["financials"].where(live()).dropDuplicates(["id"])
    e = (f.select("id", F.explode("budget_assignments").alias("e")).where(F.col("e.deleted") == 0)
         .select("id", F.col("e.node_id").alias("node_id"),
                 F.col("e.primary_assignment").alias("primary_assignment")).distinct())
    s = reference_status(e, "node_id", t["forecast_nodes"], "id")
    return s.where(F.col("status").isNotNull())


def financials_orphan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return financials_orphan_nodes_check(tables_of(spark, data_dir))


def totals_orphan_nodes_check(t: Tables) -> DataFrame:
    """Nodes holding live totals rows that are missing or soft-deleted in the node table."""
    rows = (t["forecast_totals"].where(live()).groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("totals_rows")))
    s = reference_status(rows, "node_id", t["forecast_nodes"], "id")
    return s.where(F.col("status").isNotNull()).select("node_id", "status", "totals_rows")


def totals_orphan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_orphan_nodes_check(tables_of(spark, data_dir))


def totals_unknown_periods_check(t: Tables) -> DataFrame:
    """Period ids of live totals and targets that match no live calendar row."""
    totals = (t["forecast_totals"].where(live()).groupBy(F.col("fdim_date_id").alias("period_id"))
              .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("totals")))
    targets = (t["targets"].where(live()).groupBy(F.col("timeperiod_id").alias("period_id"))
               .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("targets")))
    s = reference_status(totals.unionByName(targets), "period_id", t["fdim_date"], "id")
    return s.where(F.col("status").isNotNull()).select("source", "period_id", "status", "rows")


def totals_unknown_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_unknown_periods_check(tables_of(spark, data_dir))


def fdim_date_conflicts_check(t: Tables) -> DataFrame:
    """Calendar quarters (used by budget detail or present in the calendar) with no live
    period row or with several."""
    d = t["fdim_date"]
    quarters = (t["financials"].where(live()).select("year", "quarter")
                .union(d.select(F.col("cal_year").alias("year"), F.col("cal_quarter").alias("quarter")))
                .distinct())
    live_rows = (d.where(live()).groupBy(F.col("cal_year").alias("year"), F.col("cal_quarter").alias("quarter"))
                 .agg(F.count(F.lit(1)).alias("live_periods"), F.collect_list("id").alias("_ids")))
    j = quarters.join(F.broadcast(live_rows), ["year", "quarter"], "left")
    return (j.select("year", "quarter", F.coalesce(F.col("live_periods"), F.lit(0)).alias("live_periods"),
                     sorted_join(F.coalesce(F.col("_ids"), F.array().cast("array<string>")))
                     .alias("period_ids"))
            .where(F.col("live_periods") != 1))


def fdim_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fdim_date_conflicts_check(tables_of(spark, data_dir))


def period_id_format_check_check(t: Tables) -> DataFrame:
    """Calendar rows whose id does not start with the quarter's first day (yyyyMMdd-) or
    whose start or end date is not that of its year and quarter."""
    d = t["fdim_date"]
    q = F.col("cal_quarter")
    valid_q = q.between(1, 4)
    first_day = F.add_months(F.make_date(F.col("cal_year"), F.lit(1), F.lit(1)), (q - 1) * 3)
    last_day = F.date_sub(F.add_months(first_day, 3), 1)
    prefix_ok = F.coalesce(F.col("id").startswith(F.concat(F.date_format("start_date", "yyyyMMdd"),
                                                           F.lit("-"))), F.lit(False))
    start_ok = F.coalesce(valid_q & (F.col("start_date") == first_day), F.lit(False))
    end_ok = F.coalesce(valid_q & (F.col("end_date") == last_day), F.lit(False))
    problems = F.concat_ws(",", F.when(~prefix_ok, F.lit("id_prefix")),
                           F.when(~start_ok, F.lit("start_date")), F.when(~end_ok, F.lit("end_date")))
    return (d.select("id", "cal_year", "cal_quarter", "start_date", "end_date", problems.alias("problems"))
            .where(F.col("problems") != ""))


def period_id_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_id_format_check_check(tables_of(spark, data_dir))


def financials_primary_assignment_check_check(t: Tables) -> DataFrame:
    """Live financials booked to no live primary node, or to several."""
    f = t["financials"].where(live()).dropDuplicates(["id"])
    primaries = F.coalesce(F.array_size(F.filter(
        "budget_assignments", lambda e: (e["deleted"] == 0) & (e["primary_assignment"] == 1))), F.lit(0))
    f = f.select("id", "year", "quarter", "revenue_type", "amount", primaries.cast("int").alias("primaries"))
    return (f.where(F.col("primaries") != 1)
            .withColumn("problem", F.when(F.col("primaries") == 0, "none").otherwise("several")))


def financials_primary_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return financials_primary_assignment_check_check(tables_of(spark, data_dir))


def totals_grand_duplicates_check(t: Tables) -> DataFrame:
    """(node, period, revenue type) keys with more than one distinct live grand-total row."""
    g = t["forecast_totals"].where(live() & is_grand_total()).select(
        "node_id", "fdim_date_id", "revenue_type", "id").distinct()
    per_key = g.groupBy("node_id", "fdim_date_id", "revenue_type").agg(
        F.countDistinct("id").alias("totals"), F.collect_set("id").alias("_ids"))
    return (per_key.where(F.col("totals") >= 2)
            .select("node_id", "fdim_date_id", "revenue_type", "totals", sorted_join(F.col("_ids")).alias("ids")))


def totals_grand_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_grand_duplicates_check(tables_of(spark, data_dir))


def nodes_without_owner_check(t: Tables) -> DataFrame:
    """Live non-manager nodes (NULL worksheet version included) with no live owner user."""
    n = (t["forecast_nodes"].where(live() & (trimmed("worksheet_version") != "MANAGER"))
         .dropDuplicates(["id"]))
    has_owner = F.exists(F.coalesce(F.col("users"), F.array()),
                         lambda u: (u["deleted"] == 0) & (F.trim(u["user_type"]) == "OWNER"))
    return (n.where(~F.coalesce(has_owner, F.lit(False)))
            .select("id", "worksheet_version",
                    F.coalesce(F.array_size(F.col("users")), F.lit(0)).cast("int").alias("users")))


def nodes_without_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes_without_owner_check(tables_of(spark, data_dir))


def owner_nodes_per_user_check(t: Tables) -> DataFrame:
    """Users owning two or more live non-manager nodes, which multiplies channel rows."""
    links = owner_links(t).select(F.col("owner_user_id").alias("assigned_user_id"), "node_id").distinct()
    per_user = links.groupBy("assigned_user_id").agg(
        F.count(F.lit(1)).alias("nodes"), F.collect_list("node_id").alias("_ids"))
    return (per_user.where(F.col("nodes") >= 2)
            .select("assigned_user_id", "nodes", sorted_join(F.col("_ids")).alias("node_ids")))


def owner_nodes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_nodes_per_user_check(tables_of(spark, data_dir))


def rli_user_without_owner_node_check(t: Tables) -> DataFrame:
    """Live line items whose user owns no live non-manager node (or who have no user)."""
    owned = owner_links(t).select(F.col("owner_user_id").alias("user")).distinct()
    rli = t["revenue_line_items"].where(live()).dropDuplicates(["id"]).select(
        "id", "assigned_user_id", "opportunity_id")
    return rli.join(owned, rli["assigned_user_id"] == owned["user"], "left_anti")


def rli_user_without_owner_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return rli_user_without_owner_node_check(tables_of(spark, data_dir))


LATE_GRACE_DAYS = 90


def late_row_audit_check(t: Tables, grace_days: int = LATE_GRACE_DAYS) -> DataFrame:
    """Totals and target rows modified more than ``grace_days`` after their quarter ended.

    A period id with several calendar rows uses the latest end date; rows of unknown
    periods are not reported. The calendar has a fixed size and is broadcast.
    """
    periods = F.broadcast(t["fdim_date"].groupBy(F.col("id").alias("period_id"))
                          .agg(F.max("end_date").alias("end_date")))
    totals = t["forecast_totals"].select(F.lit("totals").alias("source"), "id",
                                         F.col("fdim_date_id").alias("period_id"), "date_modified")
    targets = t["targets"].select(F.lit("targets").alias("source"), "id",
                                  F.col("timeperiod_id").alias("period_id"), "date_modified")
    rows = totals.unionByName(targets).join(periods, "period_id", "inner")
    cutoff = F.date_add(F.col("end_date"), grace_days + 1).cast("timestamp_ntz")
    late = rows.where(F.col("date_modified") >= cutoff)
    days = F.datediff(F.to_date("date_modified"), F.col("end_date")) - grace_days
    return late.select("source", "id", "period_id", "date_modified",
                       days.cast("int").alias("days_late")).distinct()


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_row_audit_check(tables_of(spark, data_dir))


def opportunity_forecast_summary_check(t: Tables) -> DataFrame:
    """Per live opportunity: live line items, their live roadmaps and summed seller
    forecast. Each level is aggregated before it is joined to the next, so the global
    opportunity's many line items arrive as one row per line item."""
    facts = (t["forecast_roadmap"].where(live() & (F.col("fact_type") == 1)).dropDuplicates(["id"])
             .select(F.col("id").alias("roadmap_id"), "seller_amount_usd"))
    roadmaps = t["roadmaps"].where(live()).dropDuplicates(["id"]).select(
        F.col("id").alias("roadmap_id"), "rli_id")
    per_rli = (roadmaps.join(facts, "roadmap_id", "left").groupBy("rli_id")
               .agg(F.count(F.lit(1)).alias("roadmaps"), F.sum("seller_amount_usd").alias("seller_amount")))
    rli = t["revenue_line_items"].where(live()).dropDuplicates(["id"]).select(
        F.col("id").alias("rli_id"), "opportunity_id")
    per_opp = (rli.join(per_rli, "rli_id", "left").groupBy("opportunity_id")
               .agg(F.count(F.lit(1)).alias("line_items"),
                    F.coalesce(F.sum("roadmaps"), F.lit(0)).alias("roadmaps"),
                    F.sum("seller_amount").alias("seller_amount")))
    opp = t["opportunities"].where(live()).dropDuplicates(["id"]).select(
        F.col("id").alias("opportunity_id"), (trimmed("assigned_bp_id") != "").alias("partner"))
    j = opp.join(per_opp, "opportunity_id", "left")
    return j.select("opportunity_id", "partner",
                    F.coalesce(F.col("line_items"), F.lit(0)).cast("bigint").alias("line_items"),
                    F.coalesce(F.col("roadmaps"), F.lit(0)).cast("bigint").alias("roadmaps"),
                    F.col("seller_amount").cast("decimal(28,0)").alias("seller_amount"))


def opportunity_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunity_forecast_summary_check(tables_of(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views) for the integrity checks.
RLI_ORPHANS_SQL = """
with l as (select distinct rtrim(id) as id, rtrim(opportunity_id) as opportunity_id
           from revenue_line_items where deleted = 0),
o as (select rtrim(id) as id, max(case when deleted = 0 then 1 else 0 end) as any_live
      from opportunities group by 1)
select l.id, l.opportunity_id, case when o.id is null then 'missing' else 'deleted' end as status
from l left join o on o.id = l.opportunity_id where o.id is null or o.any_live = 0
"""

TOTALS_ORPHAN_NODES_SQL = """
with r as (select rtrim(node_id) as node_id, count(*) as totals_rows from forecast_totals
           where deleted = 0 group by 1),
n as (select rtrim(id) as id, max(case when deleted = 0 then 1 else 0 end) as any_live
      from forecast_nodes group by 1)
select r.node_id, case when n.id is null then 'missing' else 'deleted' end as status, r.totals_rows
from r left join n on n.id = r.node_id where n.id is null or n.any_live = 0
"""

TOTALS_UNKNOWN_PERIODS_SQL = """
with r as (
  select 'totals' as source, rtrim(fdim_date_id) as period_id, count(*) as rows
  from forecast_totals where deleted = 0 group by 1, 2
  union all
  select 'targets', rtrim(timeperiod_id), count(*) from targets where deleted = 0 group by 1, 2),
d as (select rtrim(id) as id, max(case when deleted = 0 then 1 else 0 end) as any_live
      from fdim_date group by 1)
select r.source, r.period_id, case when d.id is null then 'missing' else 'deleted' end as status, r.rows
from r left join d on d.id = r.period_id where d.id is null or d.any_live = 0
"""

FINANCIALS_PRIMARY_ASSIGNMENT_CHECK_SQL = """
with f as (select distinct * exclude (date_modified) from financials where deleted = 0)
select rtrim(id) as id, year, quarter, revenue_type, amount, p as primaries,
  case when p = 0 then 'none' else 'several' end as problem
from (select *, coalesce(len(list_filter(budget_assignments,
        lambda e: e.deleted = 0 and e.primary_assignment = 1)), 0)::int as p from f)
where p != 1
"""

FDIM_DATE_CONFLICTS_SQL = """
with q as (select distinct year, quarter from financials where deleted = 0
           union select cal_year, cal_quarter from fdim_date)
select q.year, q.quarter, count(d.id) as live_periods,
  coalesce(string_agg(rtrim(d.id), ',' order by rtrim(d.id)), '') as period_ids
from q left join fdim_date d on d.cal_year = q.year and d.cal_quarter = q.quarter and d.deleted = 0
group by all having count(d.id) != 1
"""

TOTALS_GRAND_DUPLICATES_SQL = """
select rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id, revenue_type,
  count(distinct rtrim(id)) as totals, string_agg(distinct rtrim(id), ',' order by rtrim(id)) as ids
from forecast_totals
where deleted = 0 and breakout_1_key = 'TOTAL' and breakout_2_key = 'TOTAL' and breakout_3_key = 'TOTAL'
group by all having count(distinct rtrim(id)) >= 2
"""

OWNER_NODES_PER_USER_SQL = """
with l as (
  select distinct rtrim(u.assigned_user_id) as assigned_user_id, rtrim(id) as node_id
  from (select *, unnest(users) as u from forecast_nodes)
  where deleted = 0 and u.deleted = 0 and trim(u.user_type) = 'OWNER'
    and worksheet_version is not null and trim(worksheet_version) != 'MANAGER')
select assigned_user_id, count(*) as nodes, string_agg(node_id, ',' order by node_id) as node_ids
from l group by 1 having count(*) >= 2
"""

RLI_USER_WITHOUT_OWNER_NODE_SQL = """
with owned as (
  select distinct rtrim(u.assigned_user_id) as user_id
  from (select *, unnest(users) as u from forecast_nodes)
  where deleted = 0 and u.deleted = 0 and trim(u.user_type) = 'OWNER'
    and worksheet_version is not null and trim(worksheet_version) != 'MANAGER')
select distinct rtrim(id) as id, rtrim(assigned_user_id) as assigned_user_id,
  rtrim(opportunity_id) as opportunity_id
from revenue_line_items
where deleted = 0 and (assigned_user_id is null
  or rtrim(assigned_user_id) not in (select user_id from owned where user_id is not null))
"""

LATE_ROW_AUDIT_SQL = """
with p as (select rtrim(id) as id, max(end_date) as end_date from fdim_date group by 1),
r as (select 'totals' as source, rtrim(id) as id, rtrim(fdim_date_id) as period_id, date_modified
      from forecast_totals
      union all select 'targets', rtrim(id), rtrim(timeperiod_id), date_modified from targets)
select distinct r.source, r.id, r.period_id, r.date_modified,
  (datediff('day', p.end_date, cast(r.date_modified as date)) - 90)::int as days_late
from r join p on p.id = r.period_id
where r.date_modified >= cast(p.end_date + interval 91 day as timestamp)
"""

OPPORTUNITY_FORECAST_SUMMARY_SQL = """
with o as (select distinct rtrim(id) as id, trim(coalesce(assigned_bp_id, '')) != '' as partner
           from opportunities where deleted = 0),
l as (select distinct rtrim(id) as id, rtrim(opportunity_id) as opp from revenue_line_items where deleted = 0),
r as (select distinct rtrim(id) as id, rtrim(rli_id) as rli_id from roadmaps where deleted = 0),
f as (select distinct rtrim(id) as id, seller_amount_usd from forecast_roadmap
      where deleted = 0 and fact_type = 1)
select o.id as opportunity_id, o.partner,
  (select count(*) from l where l.opp = o.id) as line_items,
  (select count(*) from r join l on l.id = r.rli_id where l.opp = o.id) as roadmaps,
  (select sum(f.seller_amount_usd) from f join r on r.id = f.id join l on l.id = r.rli_id
   where l.opp = o.id) as seller_amount
from o
"""

FINANCIALS_ORPHAN_NODES_SQL = """
with e as (
  select distinct rtrim(f.id) as id, rtrim(f.a.node_id) as node_id, f.a.primary_assignment
  from (select id, unnest(budget_assignments) as a from financials where deleted = 0) f
  where f.a.deleted = 0),
n as (select rtrim(id) as id, max(case when deleted = 0 then 1 else 0 end) as any_live
      from forecast_nodes group by 1)
select e.id, e.node_id, e.primary_assignment,
  case when n.id is null then 'missing' else 'deleted' end as status
from e left join n on n.id = e.node_id where n.id is null or n.any_live = 0
"""

NODES_WITHOUT_OWNER_SQL = """
select distinct rtrim(id) as id, worksheet_version, coalesce(len(users), 0)::int as users
from forecast_nodes
where deleted = 0 and coalesce(trim(worksheet_version), '') != 'MANAGER'
  and coalesce(len(list_filter(users, lambda u: u.deleted = 0 and trim(u.user_type) = 'OWNER')), 0) = 0
"""

PERIOD_ID_FORMAT_CHECK_SQL = """
with d as (
  select rtrim(id) as id, cal_year, cal_quarter, start_date, end_date,
    case when cal_quarter between 1 and 4
      then make_date(cal_year, 3 * (cal_quarter - 1) + 1, 1) end as first_day
  from fdim_date),
c as (
  select *, coalesce(starts_with(id, strftime(start_date, '%Y%m%d') || '-'), false) as ok_id,
    coalesce(start_date = first_day, false) as ok_start,
    coalesce(end_date = cast(first_day + interval 3 month - interval 1 day as date), false) as ok_end
  from d)
select id, cal_year, cal_quarter, start_date, end_date,
  concat_ws(',', case when not ok_id then 'id_prefix' end, case when not ok_start then 'start_date' end,
            case when not ok_end then 'end_date' end) as problems
from c where not (ok_id and ok_start and ok_end)
"""


def _reference_sql(name: str, table: str, column, target: str, target_col: str) -> str:
    if isinstance(column, tuple):
        array, field = column
        values = (f"select rtrim(e.{field}) as v from (select unnest({array}) as e from {table} "
                  f"where deleted = 0) where e.deleted = 0")
    else:
        values = f"select rtrim({column}) as v from {table} where deleted = 0"
    return f"""
  select '{name}' as reference, count(*) as referring,
    count(*) filter (where t.id is null) as missing,
    count(*) filter (where t.any_live = 0) as deleted_only
  from ({values}) r
  left join (select rtrim({target_col}) as id, max(case when deleted = 0 then 1 else 0 end) as any_live
             from {target} group by 1) t on t.id = r.v
  where trim(coalesce(r.v, '')) != ''"""


REFERENTIAL_INTEGRITY_SUMMARY_SQL = " union all ".join(_reference_sql(*ref) for ref in REFERENCES)
