"""Deal-size checks: roadmaps of one deal that should share the line-item owner's deal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import diff_text, empty_or_null, live, not_blank, sorted_join
from ..operators.pairs import differing_pair_count, differing_pairs
from ..session import checkpointed
from ..sources.parquet import tables_of
from .common import Tables

SELLER_FACT = 1


def base_rows(t: Tables) -> DataFrame:
    """Live seller-forecast facts (fact type 1) with a live attribute row, each joined to
    its live dimension row. Columns: fact, dimension and attribute fields, flattened."""
    f = t["forecast_roadmap"].where(
        live() & (F.col("fact_type") == SELLER_FACT) & F.col("misc").isNotNull()
        & (F.col("misc.deleted") == 0))
    f = f.select(F.col("id").alias("roadmap"), "fdim_roadmap_id", "revenue_type",
                 "manager_roadmap_id", "seller_amount_usd", "manager_amount_usd",
                 F.col("misc.deal_size_id").alias("dealsize"),
                 F.col("misc.lio_indc").alias("lio_indc"))
    d = t["fdim_roadmap"].where(live()).select(
        F.col("id").alias("d_id"), "rli_id", "opportunity_id")
    return f.join(d, f["fdim_roadmap_id"] == d["d_id"], "inner").drop("d_id", "fdim_roadmap_id")


def seller_rows(t: Tables) -> DataFrame:
    """Seller base rows (no manager roadmap) enriched with the live line item's product
    level and every deal-size group of that level and revenue type.

    The deal-size table has a fixed size and is broadcast.
    """
    b = base_rows(t).where(empty_or_null("manager_roadmap_id"))
    rli = t["revenue_line_items"].where(live()).select(F.col("id").alias("l_id"), "level15")
    groups = F.broadcast(t["deal_size_attr"].select(
        F.col("level15").alias("g_level15"), F.col("revenue_type").alias("g_revenue_type"),
        "group_id"))
    s = b.join(rli, b["rli_id"] == rli["l_id"], "inner").drop("l_id")
    return (s.join(groups, (s["level15"] == groups["g_level15"])
                   & (s["revenue_type"] == groups["g_revenue_type"]), "inner")
            .drop("g_level15", "g_revenue_type"))


SELLER_COLUMNS = ["opportunity_id", "revenue_type", "group_id", "rli_id", "roadmap", "dealsize",
                  "lio_indc", "seller_amount_usd", "level15"]


def dealsize_seller_check(t: Tables) -> DataFrame:
    """Pairs of seller roadmaps in one opportunity, revenue type and deal-size group whose
    deal sizes differ; the first is a line-item owner, the second another owner or a
    non-owner on the same line item. Two owners give a row in each order.

    Pairs are built by :func:`differing_pairs`, an equi-join on the group keys and the
    other side's deal size, so agreeing roadmaps of a huge deal are never paired. The
    enriched seller rows feed six branches of those joins, so they are computed once
    and written to the checkpoint folder.
    """
    s = checkpointed(seller_rows(t).select(*SELLER_COLUMNS))
    owners = s.where(F.col("lio_indc") == 1)
    others = s.where(F.col("lio_indc") == 0)
    keys = ["opportunity_id", "revenue_type", "group_id"]
    both_owners = differing_pairs(owners, owners, keys, "dealsize")
    same_item = differing_pairs(owners, others, keys + ["rli_id"], "dealsize")
    pairs = both_owners.unionByName(same_item)
    return pairs.select(
        diff_text("b_dealsize", "a_dealsize").alias("dealsize_diff"),
        F.col("a_opportunity_id").alias("opportunity_id"), F.col("a_revenue_type").alias("revenue_type"),
        F.col("a_level15").alias("level15"), F.col("a_group_id").alias("group_id"),
        F.col("a_rli_id").alias("lio_rli_id"), F.col("b_rli_id").alias("seller2_rli_id"),
        F.col("a_roadmap").alias("lio_roadmap"), F.col("b_roadmap").alias("seller2_roadmap"),
        F.col("a_dealsize").alias("lio_dealsize"), F.col("b_dealsize").alias("seller2_dealsize"),
        F.col("a_lio_indc").alias("lio_lio_indc"), F.col("b_lio_indc").alias("seller2_lio_indc"),
        F.col("a_seller_amount_usd").alias("lio_seller_amount"),
        F.col("b_seller_amount_usd").alias("seller2_seller_amount"))


def dealsize_seller_count(t: Tables) -> int:
    """The number of rows of :func:`dealsize_seller_check`, without forming pairs."""
    s = checkpointed(seller_rows(t).select("opportunity_id", "revenue_type", "group_id", "rli_id", "dealsize", "lio_indc"))
    owners, others = s.where(F.col("lio_indc") == 1), s.where(F.col("lio_indc") == 0)
    keys = ["opportunity_id", "revenue_type", "group_id"]
    return (differing_pair_count(owners, owners, keys, "dealsize")
            + differing_pair_count(owners, others, keys + ["rli_id"], "dealsize"))


def dealsize_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealsize_seller_check(tables_of(spark, data_dir))


def dealsize_manager_check(t: Tables) -> DataFrame:
    """Manager roadmaps whose deal size differs from the owner seller roadmap's on the same
    line item and revenue type. The base rows feed both sides of the pair join and are
    computed once (written to the checkpoint folder)."""
    b = checkpointed(base_rows(t).select("opportunity_id", "revenue_type", "rli_id", "roadmap", "dealsize",
                                         "lio_indc", "manager_roadmap_id", "manager_amount_usd"))
    managers = b.where(not_blank("manager_roadmap_id"))
    owners = b.where(empty_or_null("manager_roadmap_id") & (F.col("lio_indc") == 1))
    pairs = differing_pairs(managers, owners, ["rli_id", "revenue_type"], "dealsize", "m_", "o_")
    return pairs.select(
        diff_text("m_dealsize", "o_dealsize").alias("dealsize_diff"),
        F.col("o_opportunity_id").alias("opportunity_id"), F.col("o_revenue_type").alias("revenue_type"),
        F.col("o_rli_id").alias("rli_id"), F.col("o_roadmap").alias("lio_roadmap"),
        F.col("m_roadmap").alias("manager_roadmap"), F.col("o_lio_indc").alias("lio_indc"),
        F.col("m_lio_indc").alias("manager_indc"), F.col("m_manager_amount_usd").alias("manager_amount_usd"))


def dealsize_manager_count(t: Tables) -> int:
    """The number of rows of :func:`dealsize_manager_check`, without forming pairs."""
    b = base_rows(t).select("rli_id", "revenue_type", "dealsize", "lio_indc", "manager_roadmap_id")
    owners = b.where(empty_or_null("manager_roadmap_id") & (F.col("lio_indc") == 1))
    return differing_pair_count(b.where(not_blank("manager_roadmap_id")), owners, ["rli_id", "revenue_type"], "dealsize")


def dealsize_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealsize_manager_check(tables_of(spark, data_dir))


def dealsize_unassigned_check(t: Tables) -> DataFrame:
    """Non-owner seller roadmaps with a real deal size (not NULL, not 'UNA') while no owner
    seller roadmap exists on their line item and revenue type."""
    sellers = base_rows(t).where(empty_or_null("manager_roadmap_id"))
    candidates = sellers.where((F.col("lio_indc") == 0) & F.col("dealsize").isNotNull()
                               & (F.col("dealsize") != "UNA"))
    owned = sellers.where(F.col("lio_indc") == 1).select("rli_id", "revenue_type").distinct()
    orphans = candidates.join(owned, ["rli_id", "revenue_type"], "left_anti")
    return orphans.select("opportunity_id", "revenue_type", "rli_id",
                          F.col("roadmap").alias("roadmap1"), F.col("lio_indc").alias("lio_1"),
                          F.col("dealsize").alias("deal_size_id"))


def dealsize_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealsize_unassigned_check(tables_of(spark, data_dir))


def dealsize_conflict_groups_check(t: Tables) -> DataFrame:
    """Per opportunity, revenue type and deal-size group, owner roadmaps carrying more than
    one deal size; an aggregate, so even the largest deal costs one row per group."""
    owners = seller_rows(t).where(F.col("lio_indc") == 1)
    g = owners.groupBy("opportunity_id", "revenue_type", "group_id").agg(
        F.count(F.lit(1)).alias("owner_rows"), F.collect_set("dealsize").alias("_sizes"))
    return (g.withColumn("distinct_sizes", F.size("_sizes").cast("bigint"))
            .where(F.col("distinct_sizes") > 1)
            .select("opportunity_id", "revenue_type", "group_id", "owner_rows", "distinct_sizes",
                    sorted_join(F.col("_sizes")).alias("sizes")))


def dealsize_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealsize_conflict_groups_check(tables_of(spark, data_dir))


def _linked_seller_facts(t: Tables, owner_fields: bool) -> DataFrame:
    f = t["forecast_roadmap"].where(live() & (F.col("fact_type") == SELLER_FACT)
                                    & not_blank("revenue_type"))
    if owner_fields:
        f = f.where(empty_or_null("manager_roadmap_id") & F.col("misc").isNotNull()
                    & (F.col("misc.deleted") == 0))
    d = t["fdim_roadmap"].where(live()).select(F.col("id").alias("d_id"), F.col("rli_id"))
    return f.join(d, f["fdim_roadmap_id"] == d["d_id"], "inner")


def rli_owner_roadmap_check_check(t: Tables) -> DataFrame:
    """Line items and revenue types whose seller roadmaps have no owner, or several."""
    f = _linked_seller_facts(t, owner_fields=True)
    rli = t["revenue_line_items"].where(live()).select(F.col("id").alias("rli_id")).distinct()
    f = f.join(rli, "rli_id", "left_semi")
    per_key = f.groupBy("rli_id", "revenue_type").agg(
        F.countDistinct("id").alias("sellers"),
        F.countDistinct(F.when(F.col("misc.lio_indc") == 1, F.col("id"))).alias("owners"))
    return per_key.where(F.col("owners") != 1)


def rli_owner_roadmap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rli_owner_roadmap_check_check(tables_of(spark, data_dir))


def rli_unknown_level15_check(t: Tables) -> DataFrame:
    """Live line items whose product level has no deal-size group for the revenue type of
    their linked seller facts (NULL levels never match)."""
    f = _linked_seller_facts(t, owner_fields=False)
    counted = f.groupBy("rli_id", "revenue_type").agg(F.count(F.lit(1)).alias("facts"))
    rli = (t["revenue_line_items"].where(live()).dropDuplicates(["id"])
           .select(F.col("id").alias("rli_id"), "level15"))
    j = counted.join(rli, "rli_id", "inner")
    groups = F.broadcast(t["deal_size_attr"].select("level15", "revenue_type").distinct())
    unknown = j.join(groups, (j["level15"] == groups["level15"])
                     & (j["revenue_type"] == groups["revenue_type"]), "left_anti")
    return unknown.select("rli_id", "level15", "revenue_type", "facts")


def rli_unknown_level15(spark: SparkSession, data_dir: str) -> DataFrame:
    return rli_unknown_level15_check(tables_of(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views) for the deal-size checks.
_BASE_SQL = """
  select rtrim(f.id) as roadmap, f.revenue_type, rtrim(f.manager_roadmap_id) as manager_roadmap_id,
         f.seller_amount_usd, f.manager_amount_usd, f.misc.deal_size_id as dealsize,
         f.misc.lio_indc as lio_indc, rtrim(d.rli_id) as rli_id, rtrim(d.opportunity_id) as opportunity_id
  from forecast_roadmap f join fdim_roadmap d on rtrim(d.id) = rtrim(f.fdim_roadmap_id) and d.deleted = 0
  where f.deleted = 0 and f.fact_type = 1 and f.misc is not null and f.misc.deleted = 0
"""

_SELLER_SQL = f"""
  select b.*, l.level15, g.group_id
  from ({_BASE_SQL}) b
  join revenue_line_items l on rtrim(l.id) = b.rli_id and l.deleted = 0
  join deal_size_attr g on g.level15 = l.level15 and g.revenue_type = b.revenue_type
  where coalesce(b.manager_roadmap_id, '') = ''
"""

DEALSIZE_SELLER_SQL = f"""
with s as ({_SELLER_SQL})
select b.dealsize || ' != ' || a.dealsize as dealsize_diff, a.opportunity_id, a.revenue_type,
  a.level15, a.group_id, a.rli_id as lio_rli_id, b.rli_id as seller2_rli_id,
  a.roadmap as lio_roadmap, b.roadmap as seller2_roadmap, a.dealsize as lio_dealsize,
  b.dealsize as seller2_dealsize, a.lio_indc as lio_lio_indc, b.lio_indc as seller2_lio_indc,
  a.seller_amount_usd as lio_seller_amount, b.seller_amount_usd as seller2_seller_amount
from s a join s b on a.opportunity_id = b.opportunity_id and a.revenue_type = b.revenue_type
  and a.group_id = b.group_id
where a.dealsize != b.dealsize and a.lio_indc = 1
  and (b.lio_indc = 1 or (b.lio_indc = 0 and a.rli_id = b.rli_id))
"""

DEALSIZE_MANAGER_SQL = f"""
with b as ({_BASE_SQL})
select m.dealsize || ' != ' || o.dealsize as dealsize_diff, o.opportunity_id, o.revenue_type,
  o.rli_id, o.roadmap as lio_roadmap, m.roadmap as manager_roadmap, o.lio_indc,
  m.lio_indc as manager_indc, m.manager_amount_usd
from b m join b o on m.rli_id = o.rli_id and m.revenue_type = o.revenue_type
where trim(coalesce(m.manager_roadmap_id, '')) != '' and coalesce(o.manager_roadmap_id, '') = ''
  and o.lio_indc = 1 and m.dealsize != o.dealsize
"""

DEALSIZE_UNASSIGNED_SQL = f"""
with s as (select * from ({_BASE_SQL}) where coalesce(manager_roadmap_id, '') = '')
select a.opportunity_id, a.revenue_type, a.rli_id, a.roadmap as roadmap1, a.lio_indc as lio_1,
  a.dealsize as deal_size_id
from s a
where a.lio_indc = 0 and a.dealsize is not null and a.dealsize != 'UNA'
  and not exists (select 1 from s o where o.lio_indc = 1 and o.rli_id = a.rli_id
                  and o.revenue_type = a.revenue_type)
"""

DEALSIZE_CONFLICT_GROUPS_SQL = f"""
select opportunity_id, revenue_type, group_id, count(*) as owner_rows,
  count(distinct dealsize) as distinct_sizes, string_agg(distinct dealsize, ',' order by dealsize) as sizes
from ({_SELLER_SQL}) where lio_indc = 1 group by all having count(distinct dealsize) > 1
"""

RLI_OWNER_ROADMAP_CHECK_SQL = """
with f as (
  select distinct rtrim(f.id) as id, f.revenue_type, f.misc.lio_indc as lio, rtrim(d.rli_id) as rli_id
  from forecast_roadmap f join fdim_roadmap d on rtrim(d.id) = rtrim(f.fdim_roadmap_id) and d.deleted = 0
  where f.deleted = 0 and f.fact_type = 1 and coalesce(rtrim(f.manager_roadmap_id), '') = ''
    and trim(coalesce(f.revenue_type, '')) != '' and f.misc is not null and f.misc.deleted = 0
    and rtrim(d.rli_id) in (select rtrim(id) from revenue_line_items where deleted = 0))
select rli_id, revenue_type, count(distinct id) as sellers,
  count(distinct case when lio = 1 then id end) as owners
from f group by all having count(distinct case when lio = 1 then id end) != 1
"""

RLI_UNKNOWN_LEVEL15_SQL = """
with f as (
  select rtrim(d.rli_id) as rli_id, f.revenue_type, count(*) as facts
  from forecast_roadmap f join fdim_roadmap d on rtrim(d.id) = rtrim(f.fdim_roadmap_id) and d.deleted = 0
  where f.deleted = 0 and f.fact_type = 1 and trim(coalesce(f.revenue_type, '')) != ''
  group by all),
l as (select distinct rtrim(id) as id, level15 from revenue_line_items where deleted = 0)
select f.rli_id, l.level15, f.revenue_type, f.facts
from f join l on l.id = f.rli_id
where not exists (select 1 from deal_size_attr g where g.level15 = l.level15
                  and g.revenue_type = f.revenue_type)
"""
