"""Connected components of a link table, for grouping duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _to_smallest(adjacent: DataFrame, larger_only: bool) -> DataFrame:
    """Links between each vertex's smallest neighbour (or itself) and its neighbours, which
    keep the components and shorten the paths. ``adjacent`` holds (id, other)."""
    smallest = adjacent.groupBy("id").agg(F.least("id", F.min("other")).alias("a"))
    linked = adjacent.join(smallest, "id")
    if larger_only:
        return linked.where(F.col("other") > F.col("id")).select("a", F.col("other").alias("b"))
    return linked.select("a", F.explode(F.array("id", "other")).alias("b")).where(F.col("a") != F.col("b"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that a link joins to another one; ``component`` is the
    smallest id reachable. Links with a NULL end are ignored.

    Every round links the larger neighbours of each vertex, then its smaller ones, to the
    smallest, until every component is a star around its smallest id. Only links are
    kept, at most one per vertex and neighbour, and a hub's neighbours are combined
    before the shuffle. Each round is checkpointed; the driver only learns whether any
    vertex still lies between others.
    """
    edges = checkpointed(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                         .where("a != b").distinct())
    while True:
        both = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).union(edges.select("b", "a"))
        between = both.groupBy("id").agg(F.count_if(F.col("other") < F.col("id")).alias("smaller"),
                                         F.count_if(F.col("other") > F.col("id")).alias("larger"))
        if between.where("smaller > 1 or (smaller = 1 and larger > 0)").isEmpty():
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                edges.select("a", "a").distinct())
        wide = _to_smallest(both, larger_only=True)
        edges = checkpointed(_to_smallest(wide.select(F.col("b").alias("id"), F.col("a").alias("other")),
                                          larger_only=False).distinct())
