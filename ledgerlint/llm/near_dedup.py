"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles. A text's sketch is its k smallest shingle hashes,
so two sketches together hold the k smallest hashes of the union of both sets: a uniform
sample of it, of which each value lies in both sets with the probability of their Jaccard
similarity. Candidates come from inverted lists: every run of consecutive retained values
lists the texts that have it. Texts that share a list are compared first by the sample of
their union, then, if that leaves the link possible, on their full shingle sets.

Most copies share their first few runs already. They are grouped by these, so that the full lists are
only made of runs whose texts are not in one group yet.

In a long list, not every pair is compared: each text is compared with a few leaders
drawn from the list, unless it is already in a leader's group. All lists of a text offer
leaders, so a group of thousands of near copies is joined with work in proportion to its size.
A text left outside a list's main group is compared with the whole list if that makes few pairs.
A very common passage makes long lists too, with many texts outside any group. All
links that are left are found by the texts' rarest shingles: of two texts that share
three quarters of their shingles, the rarer quarters, and one shingle more, have one in common.

Runs of three are used, of two where a set has fewer than twelve shingles: when at least three
quarters of a union are shared, so long a run of shared values must exist in sets that
fit a sketch; in larger ones, all 62 runs miss with a probability below 1e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .stored import brief_shuffles, short_lived, small_batches, stored
from .words import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH_VALUES = 64
#: Runs of each text by which most copies are grouped before all runs are compared.
FIRST_RUNS = 4
#: Texts that share a run are all compared with each other up to this many.
LIST_PAIRS = 12
#: Leaders drawn from each longer list in every pass.
LEADERS = 4
#: Texts outside a list's main group are compared with the whole list if that makes up to this many pairs.
OUTSIDERS = 64
#: So many of the commonest shingles are told apart when texts are searched by their rarest ones.
COMMON_SHINGLES = 1 << 17
#: Two similar texts whose sketches are full share fewer runs than this with a probability near 1e-6.
LEAST_RUNS = 3
#: A union sample with a share this many standard deviations below the limit rules a link out.
DEVIATIONS = 4.5
#: Rows that a Python worker holds at a time, and how many of them where each has two whole texts.
ROWS_HELD = 1000
TEXTS_HELD = 256

#: Writes an intermediate table under a name and returns it as read back.
Keep = Callable[[DataFrame, str], DataFrame]


def _runs(sketch: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of consecutive values."""
    three = mix(sketch[:-2] + mix(sketch[1:-1] + mix(sketch[2:]))) if len(sketch) > 2 else sketch[:0]
    if n >= 12:
        return three
    return np.concatenate([three, mix(~sketch[:-1] + mix(sketch[1:]))]) if len(sketch) > 1 else three


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS, k: int = SKETCH_VALUES) -> DataFrame:
    """(doc_id, n_shingles, digest, sketch) per row; ``digest`` identifies the full set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], size):
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
                rows.append((len(found), digest, found[:k].view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _fits(x, y):
    """Sets of these sizes can be similar enough."""
    return 100 * F.least(x, y) >= SIMILARITY_PERCENT * F.greatest(x, y)


def _entries(sets: DataFrame, first: int | None = None) -> DataFrame:
    """(run, id, n_shingles, component) for every run, or only the ``first`` ones, of each set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [_runs(s.view(np.uint64), n)[:first] for s, n in zip(batch["sketch"], batch["n_shingles"])]
            yield (batch.drop(columns="sketch").loc[batch.index.repeat([len(r) for r in runs])]
                   .assign(run=np.concatenate(runs).view(np.int64)))

    return (sets.select("id", "n_shingles", "component", "sketch")
            .mapInPandas(run, "id long, n_shingles long, component long, run long"))


def _shared_runs(sets: DataFrame) -> DataFrame:
    """(run, n, id, n_shingles, component) for every run whose n sets are not all in one component."""
    entries = _entries(sets)
    mixed = (entries.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"),
                                        F.max("component").alias("most")).where("least < most"))
    return entries.join(mixed.select("run", "n"), "run")


def _short_list_pairs(shared: DataFrame) -> DataFrame:
    """All pairs (a, b) of each short list that are not in one component."""
    short = shared.where(F.col("n") <= LIST_PAIRS)
    x, y = short.alias("x"), short.alias("y")
    return (x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & _fits(F.col("x.n_shingles"), F.col("y.n_shingles")))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the component that each is in by now."""
    return members.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _divided(members: DataFrame) -> DataFrame:
    """(run, main, few) of the lists with texts of several groups: the largest group, and whether the texts
    outside it make few pairs with the whole list."""
    parts = members.groupBy("run", "component").agg(F.count(F.lit(1)).alias("size"))
    return (parts.groupBy("run").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("n"))
            .where("n > main.size")
            .select("run", F.col("main.component").alias("main"),
                    ((F.col("n") - F.col("main.size")) * F.col("n") <= OUTSIDERS).alias("few")))


def _outsider_pairs(members: DataFrame, lists: DataFrame) -> DataFrame:
    """Each text outside its list's main group with all texts of other groups, where as many shingles
    as both can share (``most``) are enough for a link."""
    listed = members.join(lists.select("run", "main"), "run")
    x, y = listed.where("component != main").alias("x"), listed.alias("y")
    enough = ((100 + SIMILARITY_PERCENT) * F.least("x.most", "y.most")
              >= SIMILARITY_PERCENT * (F.col("x.n_shingles") + F.col("y.n_shingles")))
    return (x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.component") != F.col("y.component")) & enough)
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """The shingles that recur most in ``texts``, from the less to the more common one, as far as
    they recur within batches. They only set an order, so it does not matter that their number is bounded."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(np.concatenate(list(shingle_sets(batch["text"], SHINGLE_WORDS))), return_counts=True)
            yield pd.DataFrame({"run": found[n > 1].view(np.int64), "n": n[n > 1]})

    counted = texts.select("text").mapInPandas(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "run").limit(COMMON_SHINGLES).toPandas()
    return top["run"].to_numpy(np.int64)[::-1].view(np.uint64)


def _rarest_shingles(members: DataFrame, docs: DataFrame, keep: Keep) -> DataFrame:
    """(run, id, n_shingles, component, most) with each text's rarest shingles as its runs, so many that
    any two of the texts that are similar enough have one in common. ``most`` counts the text's shingles
    from this one to the commonest: two texts share no more if this is the rarest that they share."""
    ids = members.select("id", "component").distinct()
    texts = keep(docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id"), "crowded-texts")
    common = _common_shingles(texts)
    by_hash = np.argsort(common)
    ordered = common[by_hash]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], SHINGLE_WORDS):
                rank = np.zeros(len(found), np.int64)
                if len(ordered):
                    place = np.minimum(np.searchsorted(ordered, found), len(ordered) - 1)
                    rank = np.where(ordered[place] == found, by_hash[place] + 1, 0)
                rarest = found[np.argsort(rank, kind="stable")][:len(found) * (100 - SIMILARITY_PERCENT) // 100 + 1]
                rows.append((rarest.view(np.int64), len(found)))
            sizes = [len(r) for r, _ in rows]
            out = batch[["id", "component"]].assign(n_shingles=[n for _, n in rows])
            out = out.loc[out.index.repeat(sizes)].assign(run=np.concatenate([r for r, _ in rows]))
            yield out.assign(most=out["n_shingles"].to_numpy() - np.concatenate([np.arange(n) for n in sizes]))

    return texts.mapInPandas(run, "run long, id long, n_shingles long, component long, most long")


def _leader_pairs(members: DataFrame, count: int = LEADERS) -> DataFrame:
    """Each member of a long list with the list's leaders that are not yet in its group. Leaders
    are drawn by their id alone, so the lists of one group share most of them."""
    member = F.struct("id", "n_shingles", "component")
    leaders = members.groupBy("run").agg(F.array(*[
        F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("rank"), member.alias("of")))["of"]
        for i in range(count)]).alias("leaders"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    leader = F.col("leader")
    return (members.join(leaders, "run").withColumn("leader", F.explode(F.array_distinct("leaders")))
            .where((F.col("component") != leader["component"]) & _fits(F.col("n_shingles"), leader["n_shingles"]))
            .select(F.least("id", leader["id"]).alias("a"), F.greatest("id", leader["id"]).alias("b")))


def _possible(pairs: DataFrame, sets: DataFrame, k: int = SKETCH_VALUES) -> DataFrame:
    """(a, b, likely) for the pairs whose union sample does not rule out a link; ``likely``
    where the sample itself is similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b"))
    limit = SIMILARITY_PERCENT / 100

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares, least = [], []
            for x, y in zip(batch["sketch_a"], batch["sketch_b"]):
                x, y = x.view(np.uint64), y.view(np.uint64)
                merged = np.sort(np.concatenate([x, y]))
                again = merged[1:] == merged[:-1]
                # Distinct values before each repeated one; only the first k are a sample of the union.
                place = np.arange(len(again))[again] - np.arange(again.sum())
                union = min(k, len(merged) - len(place)) if len(x) == k or len(y) == k else len(merged) - len(place)
                shares.append((place < union).sum() / union)
                least.append(limit - DEVIATIONS * (limit * (1 - limit) / union) ** 0.5)
            shares = np.array(shares)
            out = batch[["a", "b"]].assign(likely=shares >= limit)
            yield out[shares >= np.array(least)]

    return both.mapInPandas(run, "a long, b long, likely boolean")


def _one_each(possible: DataFrame) -> DataFrame:
    """One pair per text, a likely one if there is any. All texts prefer the same partners, so
    these few pairs already join most of a group."""
    ends = possible.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "likely"),
                                             F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "likely")))
                           .alias("end")).select("end.*")
    partner = F.min(F.struct(~F.col("likely"), F.xxhash64("other", F.lit(0)), "other"))["other"]
    return (ends.groupBy("id").agg(partner.alias("other"))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough. Only their texts are shuffled."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], SHINGLE_WORDS), shingle_sets(batch["text_b"], SHINGLE_WORDS)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    spark = docs.sparkSession
    with short_lived(spark, "verification") as keep_for_now, small_batches(spark, TEXTS_HELD):
        pairs = keep_for_now(pairs, "pairs")
        ends = pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct()).distinct()
        texts = keep_for_now(docs.select(F.col("doc_id").alias("id"), "text").join(ends, "id"), "texts")
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(both.mapInPandas(run, "a long, b long"), "links")


def _merged(groups: DataFrame, found: DataFrame) -> DataFrame:
    """The groups after the links ``found``. Each earlier group enters as a star around its smallest id."""
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(found))


def _linked_groups(made: DataFrame, docs: DataFrame, keep: Keep) -> DataFrame:
    """(id, component) of the texts that link with others, from their sketches ``made``."""
    spark = docs.sparkSession
    same = (made.where("digest is not null and doc_id is not null").groupBy("digest")
            .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    links = made.join(same.where("copies > 1"), "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    sets = keep(made.join(same, (made["digest"] == same["digest"]) & (made["doc_id"] == same["id"]))
                .select("id", "n_shingles", "sketch").dropDuplicates(["id"]), "sets")
    alone = _entries(sets.withColumn("component", F.col("id")), FIRST_RUNS)
    first = keep(_possible(_leader_pairs(alone, 1).distinct(), sets), "first-pairs")
    groups = connected_components(links.union(_verified(_one_each(first), docs)))
    shared = keep(_shared_runs(_grouped(sets, groups)), "runs")
    long = shared.where(F.col("n") > LIST_PAIRS)
    possible = _possible(_short_list_pairs(shared).union(_leader_pairs(long)).distinct(), sets)
    groups = _merged(groups, _verified(possible.select("a", "b"), docs))
    members = keep(_grouped(long, groups).withColumn("most", F.col("n_shingles")), "members")
    lists = keep(_divided(members), "lists")
    crowded = members.join(lists.where("not few"), "run")
    # A text that shares so few crowded runs has met its partners in another list.
    often = crowded.groupBy("id").agg(F.count(F.lit(1)).alias("runs"), F.max("n_shingles").alias("size"))
    crowded = crowded.join(often.where((F.col("runs") >= LEAST_RUNS) | (F.col("size") < SKETCH_VALUES)).select("id"), "id")
    with small_batches(spark, TEXTS_HELD):
        rare = keep(_rarest_shingles(crowded, docs, keep), "rarest-shingles")
    outside = (_outsider_pairs(members, lists.where("few"))
               .union(_outsider_pairs(rare, _divided(rare))).distinct())
    return _merged(groups, _verified(_possible(outside, sets).select("a", "b"), docs))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs`` (doc_id, text).

    Texts are linked when their sets of five-word shingles have a Jaccard similarity of
    0.75 or more; ``component_id`` is the smallest doc_id reachable by links and ``kept``
    marks its row. Words are lower-cased (A-Z). A text of one to four words is one shingle.
    Empty and NULL texts link with nothing. Rows that share a doc_id are each reported, in
    one component. A row without a doc_id links with nothing, has no component and is kept.
    """
    spark = docs.sparkSession
    with short_lived(spark, "near-duplicates") as keep, small_batches(spark, ROWS_HELD), brief_shuffles(spark):
        made = stored(sketches(docs), "sketches")
        groups = _linked_groups(made, docs, keep)
    component = F.coalesce("component", "doc_id")
    return (made.join(groups, made["doc_id"] == groups["id"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest
    doc_id. Rows that repeat it entirely go as well."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").distinct()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
