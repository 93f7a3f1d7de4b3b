"""Near-duplicate vectors by sorted projection passes.

A pass gives every vector a key of concatenated random-hyperplane bits and sorts by it:
vectors at a small angle agree in most leading bits and land close together. Each is
compared with a bounded window of neighbours; pairs that are similar enough become
links, and the links of all passes are united into components. Passes use other
hyperplanes, so a pair that one pass (or a partition's edge) separates meets in another.

Links are then counted exactly within components, block against block of vectors, without
writing pairs down. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored

PASSES = 12
KEY_BITS = 60
WINDOW = 16
SIMILARITY = 0.98
BLOCK = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of the largest or smallest floats stay finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _keyed(vectors: DataFrame, passes: int) -> DataFrame:
    """Each vector once for every pass with its key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                planes = np.random.default_rng(width).standard_normal((width, passes * KEY_BITS))
                bits = (_unit(same["vector"]) @ planes > 0).reshape(len(same), passes, KEY_BITS)
                keys = bits @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                for i in range(passes):
                    yield same.assign(turn=i, width=width, key=keys[:, i])

    return vectors.select("id", "label", "vector").mapInPandas(
        run, "id long, label long, vector array<float>, turn int, width int, key long")


def _window_links(sorted_rows: DataFrame, window: int, similarity: float) -> DataFrame:
    """(a, b) of similar vectors at most ``window`` rows apart in a partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.tail(window)
            for _, same in rows.groupby(["turn", "label", "width"], sort=False):
                x, ids = _unit(same["vector"]), same["id"].to_numpy()
                for d in range(1, min(window, len(ids) - 1) + 1):
                    near = np.einsum("ij,ij->i", x[d:], x[:-d]) >= similarity
                    if near.any():
                        yield pd.DataFrame({"a": ids[d:][near], "b": ids[:-d][near]})

    return sorted_rows.mapInPandas(run, "a long, b long").where("a != b")


def _link_counts(members: DataFrame, similarity: float) -> DataFrame:
    """(id, n_links): for every member of a component, the rows that its vector is similar
    to, other than itself. ``members``: id, component, vector, copies."""
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, other = F.col("own"), F.col("other")
    placed = (members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
                      "own", "id", "vector", "copies"))
    keys = ["component", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            open_group = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            rest = rows[open_group]
            yield from counts(rows[~open_group])
        if rest is not None:
            yield from counts(rest)

    def counts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for (_, low, high), pair in rows.groupby(keys, sort=False):
            x, weight, own = _unit(pair["vector"]), pair["copies"].to_numpy(), pair["own"].to_numpy()
            near = x @ x.T >= similarity
            if low != high:
                near &= own[:, None] != own[None, :]
            else:
                np.fill_diagonal(near, True)
            yield pd.DataFrame({"id": pair["id"].to_numpy(), "n": near @ weight})

    found = placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "id long, n long")
    return found.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, passes: int = PASSES,
                           window: int = WINDOW) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, label).

    Vectors with the same label are linked when their cosine, in double precision, is at
    least ``similarity``. ``component_id`` is the smallest vec_id reachable. Vectors that are
    NULL, empty or zero, hold a NULL or non-finite component, or have no label or vec_id link with
    nothing, as do vectors of different lengths. Rows that repeat a vec_id count as copies.
    More ``passes`` find more links in larger tables.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number)
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"),
                                        F.col("embedding").cast("array<float>").alias("vector"))
    same = (rows.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    distinct = stored(same, "vectors")
    keys = ["turn", "label", "width", "key"]
    links = _window_links(_keyed(distinct, passes).repartitionByRange(*keys, "id").sortWithinPartitions(*keys, "id"),
                          window, similarity)
    groups = connected_components(links)
    members = distinct.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    alone = members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component")
    counted = _link_counts(members.join(alone, "component"), similarity)
    found = members.join(counted, "id", "left").select(
        "label", "vector", "component", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    known = rows.join(found, ["label", "vector"]).select("vec_id", "n_links", "component")
    rest = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    return known.union(rest).select("vec_id", "n_links", F.col("component").alias("component_id"),
                                    F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
