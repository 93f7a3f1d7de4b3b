"""Roadmap checks: derived sales channels, table counts and roadmap consistency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import live, not_blank, record_token, trimmed
from ..operators.keys import compare_counts, sign_word
from ..sources.parquet import tables_of
from .common import Tables


@dataclass(frozen=True)
class ChannelRules:
    """Ordered rules deriving a roadmap's sales channel; the first match wins.

    1. the opportunity has a business partner -> ``partner``
    2. the owner node's role is the partner role -> ``partner``
    3. a digital brand with a coverage role -> ``tele_coverage``
    4. a digital brand with a brand, product or solution role -> ``tele``
    5. anything else, NULL brand or role included -> ``direct``
    """
    partner: str = "BUSPARTNER"
    partner_role: str = "BUSPARTNER"
    tele_coverage: str = "TELECOV"
    tele: str = "TELE"
    direct: str = "DIRECT"
    # Brand versions counted as digital sales, and the roles of rules 3 and 4.
    digital_brands: tuple = ("DIGITAL", "INSIDE")
    coverage_roles: tuple = ("COVERAGE",)
    tele_roles: tuple = ("BRAND", "PRODUCT", "SOLUTION")

    def channel(self, bp_id: Column, role: Column, brand: Column) -> Column:
        bp, role, brand = trimmed(bp_id), trimmed(role), trimmed(brand)
        digital = brand.isin(*self.digital_brands)
        return (F.when(bp != "", self.partner)
                .when(role == self.partner_role, self.partner)
                .when(digital & role.isin(*self.coverage_roles), self.tele_coverage)
                .when(digital & role.isin(*self.tele_roles), self.tele)
                .otherwise(self.direct))


DEFAULT_CHANNEL_RULES = ChannelRules()

CHANNEL_COLUMNS = ["tickle", "rm_id", "rli_id", "opp_id", "existing_channel_id",
                   "shouldbe_channel_id", "shouldbe_assigned_bp_id", "shouldbe_assigned_user_id",
                   "node_id", "brand_version", "forecasting_role", "worksheet_version", "user_type",
                   "fdim_misc_id", "misc_id", "opp_deleted", "rm_deleted", "rli_deleted",
                   "misc_deleted", "nu_deleted", "fn_deleted", "empty"]


def owner_links(t: Tables) -> DataFrame:
    """Live owner entries of live non-manager nodes: (assigned_user_id, node columns).

    A NULL worksheet version drops the node, as the channel rules require a known one.
    """
    n = t["forecast_nodes"].where(
        live() & F.col("worksheet_version").isNotNull()
        & (F.trim(F.col("worksheet_version")) != "MANAGER"))
    u = n.select(F.col("id").alias("node_id"), "brand_version", "forecasting_role",
                 "worksheet_version", F.col("deleted").alias("fn_deleted"),
                 F.explode("users").alias("u"))
    return (u.where((F.col("u.deleted") == 0) & (F.trim(F.col("u.user_type")) == "OWNER"))
            .select(F.col("u.assigned_user_id").alias("owner_user_id"), "node_id", "brand_version",
                    "forecasting_role", "worksheet_version",
                    F.col("u.user_type").alias("user_type"), F.col("u.deleted").alias("nu_deleted"),
                    "fn_deleted"))


def channel_context(t: Tables) -> DataFrame:
    """Everything the channel rules need except the forecast fact: live roadmaps with their
    dimension-row count, line item, opportunity and every owner node of the line item's user.

    Dimension rows only multiply the output, so they are counted per roadmap first.
    """
    r = t["roadmaps"].where(live()).select(F.col("id").alias("rm_id"), F.col("rli_id"),
                                           F.col("opportunity_id").alias("opp_id"))
    dims = (t["fdim_roadmap"].where(live()).groupBy(F.col("roadmap_id").alias("rm_id"))
            .agg(F.count(F.lit(1)).alias("dim_rows")))
    rli = t["revenue_line_items"].where(live()).select(
        F.col("id").alias("l_id"), F.col("assigned_user_id").alias("shouldbe_assigned_user_id"),
        F.col("deleted").alias("rli_deleted"))
    opp = t["opportunities"].where(live()).select(
        F.col("id").alias("o_id"), F.col("assigned_bp_id").alias("shouldbe_assigned_bp_id"),
        F.col("deleted").alias("opp_deleted"))
    owners = owner_links(t)
    ctx = r.join(dims, "rm_id", "inner")
    ctx = ctx.join(rli, ctx["rli_id"] == rli["l_id"], "inner").drop("l_id")
    ctx = ctx.join(opp, ctx["opp_id"] == opp["o_id"], "inner").drop("o_id")
    return ctx.join(owners, ctx["shouldbe_assigned_user_id"] == owners["owner_user_id"],
                    "inner").drop("owner_user_id")


def channel_facts(facts: DataFrame) -> DataFrame:
    """Live forecast facts with an attribute row and a non-blank revenue type."""
    f = facts.where(live() & F.col("misc").isNotNull() & not_blank("revenue_type"))
    return f.select(F.col("id").alias("f_id"), "fdim_misc_id",
                    F.col("misc.id").alias("misc_id"),
                    F.col("misc.channel_id").alias("existing_channel_id"),
                    F.col("misc.deleted").alias("misc_deleted"), F.col("deleted").alias("rm_deleted"))


def channel_rows(t: Tables, facts: DataFrame | None = None,
                 rules: ChannelRules = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """The joined rows of the channel check with stored and rule-derived channels.

    ``facts`` replaces the forecast fact table (a stream, for instance); the rest is
    the static :func:`channel_context`. Repeated rows multiply the output.
    """
    f = channel_facts(facts if facts is not None else t["forecast_roadmap"])
    ctx = channel_context(t)
    j = f.join(ctx, f["f_id"] == ctx["rm_id"], "inner")
    shouldbe = rules.channel(F.col("shouldbe_assigned_bp_id"), F.col("forecasting_role"),
                             F.col("brand_version"))
    out = j.select(
        record_token("roadmaps", F.col("rm_id")).alias("tickle"), "rm_id", "rli_id", "opp_id",
        "existing_channel_id", shouldbe.alias("shouldbe_channel_id"), "shouldbe_assigned_bp_id",
        "shouldbe_assigned_user_id", "node_id", "brand_version", "forecasting_role",
        "worksheet_version", "user_type", "fdim_misc_id", "misc_id", "opp_deleted", "rm_deleted",
        "rli_deleted", "misc_deleted", "nu_deleted", "fn_deleted", F.lit("").alias("empty"),
        F.explode(F.sequence(F.lit(1), F.col("dim_rows").cast("int"))).alias("_copy"))
    return out.drop("_copy")


def roadmap_channel_check(t: Tables, rules: ChannelRules = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Roadmaps whose stored channel differs from the one the ordered rules derive.

    A NULL stored channel is never reported.
    """
    rows = channel_rows(t, rules=rules)
    return rows.where(F.col("existing_channel_id") != F.col("shouldbe_channel_id"))


def roadmap_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return roadmap_channel_check(tables_of(spark, data_dir))


def channel_confusion_check(t: Tables, rules: ChannelRules = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Joined channel rows counted by (stored, derived) channel, agreeing pairs included."""
    rows = channel_rows(t, rules=rules).where(F.col("existing_channel_id").isNotNull())
    return rows.groupBy("existing_channel_id", "shouldbe_channel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("rm_id").alias("roadmaps"))


def channel_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_confusion_check(tables_of(spark, data_dir))


def roadmap_counts_check(t: Tables) -> DataFrame:
    """One row comparing the live counts of roadmaps, their dimension and their facts,
    present only when the counts disagree."""
    counts = compare_counts({
        "base_roadmaps": t["roadmaps"].where(live()),
        "fdim_roadmaps": t["fdim_roadmap"].where(live()),
        "forecast_roadmap": t["forecast_roadmap"].where(live()),
    })
    fdim_diff = F.col("fdim_roadmaps") - F.col("base_roadmaps")
    fore_diff = F.col("forecast_roadmap") - F.col("base_roadmaps")
    fdim_fore = F.col("fdim_roadmaps") - F.col("forecast_roadmap")
    out = counts.select("base_roadmaps", "fdim_roadmaps", "forecast_roadmap",
                        fdim_diff.alias("fdim_diff"), fore_diff.alias("fore_diff"),
                        fdim_fore.alias("fdim_fore_diff"))
    out = out.select("*", sign_word(F.col("fdim_diff")).alias("fdim_message"),
                     sign_word(F.col("fore_diff")).alias("fore_message"),
                     sign_word(F.col("fdim_fore_diff")).alias("fore_to_fdim_message"))
    return out.where((F.col("fdim_diff") != 0) | (F.col("fore_diff") != 0)
                     | (F.col("fdim_fore_diff") != 0))


def roadmap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roadmap_counts_check(tables_of(spark, data_dir))


def roadmap_count_breakdown_check(t: Tables) -> DataFrame:
    """Ids behind a roadmap count mismatch: roadmaps without a dimension row or fact, and
    dimension rows or facts without a live roadmap. Copies are counted per id first."""
    def ids(df: DataFrame, col: str) -> DataFrame:
        return df.where(live()).groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("copies"))

    base = ids(t["roadmaps"], "id")
    dims = ids(t["fdim_roadmap"], "roadmap_id")
    facts = ids(t["forecast_roadmap"], "id")
    parts = [
        base.join(dims.select("id"), "id", "left_anti").withColumn("problem", F.lit("no_dim")),
        base.join(facts.select("id"), "id", "left_anti").withColumn("problem", F.lit("no_fact")),
        dims.join(base.select("id"), "id", "left_anti").withColumn("problem", F.lit("dim_orphan")),
        facts.join(base.select("id"), "id", "left_anti").withColumn("problem", F.lit("fact_orphan")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("id", "problem", "copies")


def roadmap_count_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return roadmap_count_breakdown_check(tables_of(spark, data_dir))


def roadmap_opportunity_mismatch_check(t: Tables) -> DataFrame:
    """Live roadmaps whose opportunity (or line item) differs from that of their live line
    item or live dimension rows; distinct rows."""
    r = t["roadmaps"].where(live()).select(F.col("id").alias("roadmap_id"), "rli_id",
                                           "opportunity_id").distinct()
    rli = t["revenue_line_items"].where(live()).select(
        F.col("id").alias("l_id"), F.col("opportunity_id").alias("l_opp")).distinct()
    dim = t["fdim_roadmap"].where(live()).select(
        F.col("roadmap_id").alias("d_rm"), F.col("rli_id").alias("d_rli"),
        F.col("opportunity_id").alias("d_opp")).distinct()
    a = (r.join(rli, r["rli_id"] == rli["l_id"], "inner")
         .where(F.col("opportunity_id") != F.col("l_opp"))
         .select("roadmap_id", F.lit("line_item").alias("source"), F.lit("opportunity_id").alias("field"),
                 F.col("opportunity_id").alias("expected"), F.col("l_opp").alias("found")))
    d = r.join(dim, r["roadmap_id"] == dim["d_rm"], "inner")
    stacked = d.select("roadmap_id", F.inline(F.array(
        F.struct(F.lit("opportunity_id").alias("field"), F.col("opportunity_id").alias("expected"),
                 F.col("d_opp").alias("found")),
        F.struct(F.lit("rli_id").alias("field"), F.col("rli_id").alias("expected"),
                 F.col("d_rli").alias("found")))))
    b = (stacked.where(F.col("expected") != F.col("found"))
         .select("roadmap_id", F.lit("dimension").alias("source"), "field", "expected", "found"))
    return a.unionByName(b).distinct()


def roadmap_opportunity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return roadmap_opportunity_mismatch_check(tables_of(spark, data_dir))


def manager_roadmap_dangling_check(t: Tables) -> DataFrame:
    """Live manager facts whose manager_roadmap_id names no live fact, one row per
    (id, manager_roadmap_id) with the number of such rows."""
    f = t["forecast_roadmap"]
    managers = f.where(live() & not_blank("manager_roadmap_id"))
    live_ids = f.where(live()).select(F.col("id").alias("target")).distinct()
    dangling = managers.join(live_ids, managers["manager_roadmap_id"] == live_ids["target"], "left_anti")
    return dangling.groupBy("id", "manager_roadmap_id").agg(
        F.first("revenue_type").alias("revenue_type"), F.count(F.lit(1)).alias("copies"))


def manager_roadmap_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    return manager_roadmap_dangling_check(tables_of(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views) for the roadmap checks.
CHANNEL_ROWS_SQL = """
  select 'roadmaps,' || trim(rtrim(r.id)) as tickle, rtrim(r.id) as rm_id, rtrim(r.rli_id) as rli_id,
    rtrim(r.opportunity_id) as opp_id, fr.misc.channel_id as existing_channel_id,
    case
      when trim(coalesce(o.assigned_bp_id, '')) <> '' then 'BUSPARTNER'
      when trim(coalesce(n.forecasting_role, '')) = 'BUSPARTNER' then 'BUSPARTNER'
      when trim(coalesce(n.brand_version, '')) in ('DIGITAL', 'INSIDE')
        and trim(coalesce(n.forecasting_role, '')) = 'COVERAGE' then 'TELECOV'
      when trim(coalesce(n.brand_version, '')) in ('DIGITAL', 'INSIDE')
        and trim(coalesce(n.forecasting_role, '')) in ('BRAND', 'PRODUCT', 'SOLUTION') then 'TELE'
      else 'DIRECT' end as shouldbe_channel_id,
    o.assigned_bp_id as shouldbe_assigned_bp_id, rtrim(l.assigned_user_id) as shouldbe_assigned_user_id,
    rtrim(n.id) as node_id, n.brand_version, n.forecasting_role, n.worksheet_version,
    n.u.user_type as user_type, rtrim(fr.fdim_misc_id) as fdim_misc_id, rtrim(fr.misc.id) as misc_id,
    o.deleted as opp_deleted, fr.deleted as rm_deleted, l.deleted as rli_deleted,
    fr.misc.deleted as misc_deleted, n.u.deleted as nu_deleted, n.deleted as fn_deleted, '' as empty
  from roadmaps r
  join fdim_roadmap d on rtrim(d.roadmap_id) = rtrim(r.id)
  join forecast_roadmap fr on rtrim(fr.id) = rtrim(r.id)
  join revenue_line_items l on rtrim(l.id) = rtrim(r.rli_id)
  join opportunities o on rtrim(o.id) = rtrim(r.opportunity_id)
  join (select *, unnest(users) as u from forecast_nodes) n
    on rtrim(n.u.assigned_user_id) = rtrim(l.assigned_user_id)
  where r.deleted = 0 and d.deleted = 0 and fr.deleted = 0 and fr.misc is not null
    and l.deleted = 0 and o.deleted = 0 and n.deleted = 0 and n.u.deleted = 0
    and trim(n.u.user_type) = 'OWNER' and n.worksheet_version is not null
    and trim(n.worksheet_version) <> 'MANAGER' and trim(coalesce(fr.revenue_type, '')) <> ''
"""

ROADMAP_CHANNEL_SQL = f"""
select * from ({CHANNEL_ROWS_SQL}) c where c.existing_channel_id != c.shouldbe_channel_id
"""

CHANNEL_CONFUSION_SQL = f"""
select existing_channel_id, shouldbe_channel_id, count(*) as rows, count(distinct rm_id) as roadmaps
from ({CHANNEL_ROWS_SQL}) c where existing_channel_id is not null group by all
"""

ROADMAP_COUNTS_SQL = """
with c as (
  select (select count(*) from roadmaps where deleted = 0) as base_roadmaps,
         (select count(*) from fdim_roadmap where deleted = 0) as fdim_roadmaps,
         (select count(*) from forecast_roadmap where deleted = 0) as forecast_roadmap),
d as (select *, fdim_roadmaps - base_roadmaps as fdim_diff, forecast_roadmap - base_roadmaps as fore_diff,
             fdim_roadmaps - forecast_roadmap as fdim_fore_diff from c)
select *,
  case when fdim_diff > 0 then 'more' when fdim_diff < 0 then 'fewer' else '' end as fdim_message,
  case when fore_diff > 0 then 'more' when fore_diff < 0 then 'fewer' else '' end as fore_message,
  case when fdim_fore_diff > 0 then 'more' when fdim_fore_diff < 0 then 'fewer' else '' end
    as fore_to_fdim_message
from d where fdim_diff != 0 or fore_diff != 0 or fdim_fore_diff != 0
"""

ROADMAP_COUNT_BREAKDOWN_SQL = """
with b as (select rtrim(id) as id, count(*) as copies from roadmaps where deleted = 0 group by 1),
d as (select rtrim(roadmap_id) as id, count(*) as copies from fdim_roadmap where deleted = 0 group by 1),
f as (select rtrim(id) as id, count(*) as copies from forecast_roadmap where deleted = 0 group by 1)
select id, 'no_dim' as problem, copies from b where id not in (select id from d)
union all select id, 'no_fact', copies from b where id not in (select id from f)
union all select id, 'dim_orphan', copies from d where id not in (select id from b)
union all select id, 'fact_orphan', copies from f where id not in (select id from b)
"""

ROADMAP_OPPORTUNITY_MISMATCH_SQL = """
with r as (select distinct rtrim(id) as id, rtrim(rli_id) as rli_id, rtrim(opportunity_id) as opp
           from roadmaps where deleted = 0)
select distinct * from (
  select r.id as roadmap_id, 'line_item' as source, 'opportunity_id' as field, r.opp as expected,
         rtrim(l.opportunity_id) as found
  from r join revenue_line_items l on rtrim(l.id) = r.rli_id and l.deleted = 0
  where rtrim(l.opportunity_id) != r.opp
  union all
  select r.id, 'dimension', 'opportunity_id', r.opp, rtrim(d.opportunity_id)
  from r join fdim_roadmap d on rtrim(d.roadmap_id) = r.id and d.deleted = 0
  where rtrim(d.opportunity_id) != r.opp
  union all
  select r.id, 'dimension', 'rli_id', r.rli_id, rtrim(d.rli_id)
  from r join fdim_roadmap d on rtrim(d.roadmap_id) = r.id and d.deleted = 0
  where rtrim(d.rli_id) != r.rli_id)
"""

MANAGER_ROADMAP_DANGLING_SQL = """
select rtrim(m.id) as id, rtrim(m.manager_roadmap_id) as manager_roadmap_id,
       min(m.revenue_type) as revenue_type, count(*) as copies
from forecast_roadmap m
where m.deleted = 0 and trim(coalesce(m.manager_roadmap_id, '')) != ''
  and rtrim(m.manager_roadmap_id) not in (select rtrim(id) from forecast_roadmap where deleted = 0)
group by all
"""
