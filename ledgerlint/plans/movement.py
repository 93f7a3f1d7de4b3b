"""How seller forecasts moved between two snapshots, at each node and everything beneath it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import blank, live
from ..operators.graph import ancestor_closure
from ..session import checkpointed
from ..sources.parquet import tables_of
from .common import Tables, live_edges
from .hierarchy import ANCESTOR_WALKS_SQL
from .roadmap import owner_links
from .snapshots import later_tables_of

FIGURES = ["opening", "added", "lost", "moved_in", "moved_out", "raised", "lowered", "closing"]


def seller_facts(t: Tables) -> DataFrame:
    """(id, kind, amount, user) of each live seller fact that reaches a live line item."""
    facts = t["forecast_roadmap"].where(live() & (F.col("fact_type") == 1) & blank("manager_roadmap_id"))
    dims = t["fdim_roadmap"].where(live()).select(F.col("id").alias("fdim_roadmap_id"), "rli_id")
    items = t["revenue_line_items"].where(live()).select(F.col("id").alias("rli_id"), F.col("assigned_user_id").alias("user"))
    return (facts.dropDuplicates(["id"]).join(dims.dropDuplicates(["fdim_roadmap_id"]), "fdim_roadmap_id")
            .join(items.dropDuplicates(["rli_id"]), "rli_id")
            .select("id", F.col("revenue_type").alias("kind"), F.col("seller_amount_usd").alias("amount"), "user"))


def counting_nodes(t: Tables, ancestors: DataFrame) -> DataFrame:
    """(user, node_id): the nodes at which a user's facts count, which are those that the user owns and all above."""
    own = owner_links(t).select(F.col("owner_user_id").alias("user"), "node_id").distinct()
    above = own.join(ancestors, own["node_id"] == ancestors["node"]).select("user", F.col("ancestor").alias("node_id"))
    return own.union(above).distinct()


def forecast_movement_between(earlier: Tables, later: Tables) -> DataFrame:
    """Per node and revenue type, the seller forecast in both snapshots and what moved it:
    opening + added + moved_in + raised = closing + lost + moved_out + lowered.

    Facts are first compared by id and summed per user and revenue type before and after, so
    only those sums, not the facts, are copied to every node above a user.
    """
    def side(t: Tables, name: str) -> DataFrame:
        return seller_facts(t).select("id", F.struct("user", "kind").alias(name), F.col("amount").alias(f"{name}_amount"))

    change = F.col("after_amount") - F.col("before_amount")
    sums = checkpointed(side(earlier, "before").join(side(later, "after"), "id", "full").groupBy("before", "after").agg(
        F.sum("before_amount").alias("opening"), F.sum("after_amount").alias("closing"),
        F.sum(F.greatest(change, F.lit(0))).alias("raised"), F.sum(F.greatest(-change, F.lit(0))).alias("lowered")))
    ancestors = ancestor_closure(live_edges(earlier)).select("node", "ancestor")

    def placed(t: Tables, name: str) -> DataFrame:
        nodes = counting_nodes(t, ancestors)
        return (sums.join(nodes, sums[name]["user"] == nodes["user"])
                .select(*sums.columns, "node_id", F.col(name)["kind"].alias("revenue_type"), F.lit(name).alias("side")))

    # One row per sum and place, which knows in which of the snapshots the facts count there.
    places = (placed(earlier, "before").union(placed(later, "after"))
              .groupBy(*sums.columns, "node_id", "revenue_type")
              .agg(F.bool_or(F.col("side") == "before").alias("was"), F.bool_or(F.col("side") == "after").alias("is")))
    was, now, both = F.col("was"), F.col("is"), F.col("was") & F.col("is")
    new, gone = F.col("before").isNull(), F.col("after").isNull()
    figures = {"opening": (was, "opening"), "added": (now & new, "closing"), "lost": (was & gone, "opening"),
               "moved_in": (now & ~new & ~was, "closing"), "moved_out": (was & ~gone & ~now, "opening"),
               "raised": (both, "raised"), "lowered": (both, "lowered"), "closing": (now, "closing")}
    return places.groupBy("node_id", "revenue_type").agg(*[
        F.sum(F.when(figures[f][0], F.col(figures[f][1])).otherwise(0)).cast("decimal(28,0)").alias(f) for f in FIGURES])


def forecast_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of the seller forecast between the earlier and the later snapshot."""
    return forecast_movement_between(tables_of(spark, data_dir), later_tables_of(spark, data_dir))


def _placed_sql(facts: str, nodes: str) -> str:
    """SQL for one snapshot's (id, revenue_type, amount, node_id), a row per node at which the fact counts."""
    return f"""
  select distinct rtrim(f.id) as id, f.revenue_type, f.seller_amount_usd as amount, p.node_id
  from {facts} f
  join fdim_roadmap d on rtrim(d.id) = rtrim(f.fdim_roadmap_id) and d.deleted = 0
  join revenue_line_items l on rtrim(l.id) = rtrim(d.rli_id) and l.deleted = 0
  left join (
    select o.person, unnest([o.node_id, w.ancestor]) as node_id
    from (select rtrim(n.id) as node_id, rtrim(n.u.assigned_user_id) as person
          from (select *, unnest(users) as u from {nodes}) n
          where n.deleted = 0 and n.u.deleted = 0 and trim(n.u.user_type) = 'OWNER' and trim(n.worksheet_version) <> 'MANAGER') o
    left join w on w.node = o.node_id) p on p.person = rtrim(l.assigned_user_id)
  where f.deleted = 0 and f.fact_type = 1 and trim(coalesce(f.manager_roadmap_id, '')) = ''"""


# Reference SQL (DuckDB, raw tables as views).
FORECAST_MOVEMENT_SQL = f"""
{ANCESTOR_WALKS_SQL},
a as ({_placed_sql("forecast_roadmap", "forecast_nodes")}),
b as ({_placed_sql("later_forecast_roadmap", "later_forecast_nodes")}),
j as (
  select coalesce(a.node_id, b.node_id) as node_id, case when a.id is null then b.revenue_type else a.revenue_type end as revenue_type,
         a.amount as x, b.amount as y, coalesce(a.id, b.id) in (select id from a) as old, coalesce(a.id, b.id) in (select id from b) as new
  from (select * from a where node_id is not null) a
  full join (select * from b where node_id is not null) b
    on a.id = b.id and a.node_id = b.node_id and a.revenue_type is not distinct from b.revenue_type)
select node_id, revenue_type, coalesce(sum(x), 0) as opening, coalesce(sum(y) filter (not old), 0) as added,
  coalesce(sum(x) filter (not new), 0) as lost, coalesce(sum(y) filter (x is null and old), 0) as moved_in,
  coalesce(sum(x) filter (y is null and new), 0) as moved_out, coalesce(sum(y - x) filter (y > x), 0) as raised,
  coalesce(sum(x - y) filter (x > y), 0) as lowered, coalesce(sum(y), 0) as closing
from j group by 1, 2
"""
