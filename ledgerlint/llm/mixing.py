"""Mix sources to target weights along a training curriculum.

Every source has a schedule of weights over training progress (0 to 1), linear between its
knots. The schedule's integral is the source's share of all words; a source is repeated at
most a few times, and what it cannot supply is shared among the others by weight. Each
source's documents stand in a fixed pseudo-random order, and inverting the source's
cumulative demand at a document's place in that order gives its training position.

Places come from a histogram: per source, the words of each of 1,024 hash ranges. So no
task sorts or sums a whole source, and what describes a source has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .stored import set_aside, stored

RANGES = 1024
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def _sized(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` set aside, with source, size (words) and place, a number from 0 to 1 that depends on the row alone."""
    rows, of = set_aside(docs)
    place = F.shiftrightunsigned(F.xxhash64(of["doc_id"], of["text"]), 11) / float(1 << 53)
    return rows.withColumns({
        "source": of["source"], "place": place,
        "size": F.coalesce(F.regexp_count(of["text"], F.lit(WORD)), F.lit(0)).cast("long")}), of


def _targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: all words shared by weight, no source above
    ``max_repeats`` times its size. The common level at which uncapped sources fill up is
    the largest that any number of capped sources leaves. One row per source is sorted."""
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = sources.where("weight > 0").withColumn("level", left / weights)
    return levelled.withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight"))).drop("level")


def _segments(knots: Column) -> Column:
    """The schedule's linear pieces: where each begins, its length, both weights and the
    integral before it."""
    area = lambda i: (knots[i + 1]["at"] - knots[i]["at"]) * (knots[i]["weight"] + knots[i + 1]["weight"]) / 2
    pieces = F.sequence(F.lit(0), F.size(knots) - 2)
    return F.transform(pieces, lambda i: F.struct(
        knots[i]["at"].alias("at"), (knots[i + 1]["at"] - knots[i]["at"]).alias("span"),
        knots[i]["weight"].alias("low"), knots[i + 1]["weight"].alias("high"),
        F.aggregate(F.filter(pieces, lambda j: j < i), F.lit(0.0), lambda s, j: s + area(j)).alias("before")))


def _progress(segments: Column, demand: Column) -> Column:
    """The training progress at which a schedule's integral reaches ``demand``."""
    piece = F.element_at(F.filter(segments, lambda s: (s["before"] <= demand) & (s["low"] + s["high"] > 0)), -1)
    rest = F.greatest(demand - piece["before"], F.lit(0.0))
    slope = (piece["high"] - piece["low"]) / piece["span"]
    root = F.sqrt(F.greatest(piece["low"] * piece["low"] + 2 * slope * rest, F.lit(0.0)))
    return F.when(rest == 0, piece["at"]).otherwise(
        F.least(piece["at"] + 2 * rest / (piece["low"] + root), F.lit(1.0)))


def _planned(docs: DataFrame, schedule: DataFrame, max_repeats: int) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` set aside, with the columns that :func:`plan_mix` adds."""
    sized, rows_of = _sized(docs)
    slim = stored(sized.select("source", "size", "place"), "mix-sizes")
    bucket = F.least(F.floor(F.col("place") * RANGES), F.lit(RANGES - 1)).cast("int")
    ranges = slim.groupBy("source", bucket.alias("range")).agg(F.sum("size").alias("words"))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    grid = sources.select("source", F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1))).alias("range"))
    filled = (grid.alias("g").join(ranges.alias("r"), F.col("g.source").eqNullSafe(F.col("r.source"))
                                   & (F.col("g.range") == F.col("r.range")), "left")
              .select("g.source", "g.range", F.coalesce("r.words", F.lit(0)).alias("words")))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    starts = (filled.withColumn("upto", F.sum("words").over(running)).groupBy("source")
              .agg(F.sort_array(F.collect_list(F.struct("range", "upto")))["upto"].alias("upto")))
    segments = schedule.select(F.col("source").alias("named"), _segments(F.col("knots")).alias("segments"))
    last = F.element_at("segments", -1)
    weighted = (sources.join(segments, F.col("source").eqNullSafe(F.col("named")))
                .withColumn("weight", last["before"] + last["span"] * (last["low"] + last["high"]) / 2).drop("named"))
    described = stored(_targets(weighted, max_repeats).join(starts.withColumnRenamed("source", "named"),
                                                            F.col("source").eqNullSafe(F.col("named")))
                       .withColumnRenamed("source", "of").drop("named"), "mix-sources")

    # A document's place in words: what precedes its range, and its share of the range.
    upto = F.element_at("upto", bucket + 1)
    earlier = F.when(bucket == 0, F.lit(0)).otherwise(F.element_at("upto", F.greatest(bucket, F.lit(1))))
    start = earlier + (F.col("place") * RANGES - bucket) * (upto - earlier)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rest = F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0))
    placed = lambda rows: (rows.join(described, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
                           .withColumns({"start": start, "whole": whole, "rest": rest})
                           .withColumn("again", F.col("start") + F.col("size") / 2 <= F.col("rest")))
    # The last pass ends at a document's edge. The document that, taken or left out, brings the
    # source closest to its target is switched.
    chosen = placed(slim).where("size > 0 and target > 0")
    gaps = chosen.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("gap"))
    effect = F.when(F.col("again"), -F.col("size")).otherwise(F.col("size"))
    off = F.abs(F.col("gap") - effect)
    switched = stored(
        chosen.join(gaps.withColumnRenamed("source", "in"), F.col("source").eqNullSafe(F.col("in")))
        .where((off < F.abs("gap")) & (F.col("rest") > 0)).groupBy("source")
        .agg(F.min_by("place", F.struct(off, "place")).alias("switch")).withColumnRenamed("source", "in"), "mix-ends")
    mixed = placed(sized).join(switched, F.col("source").eqNullSafe(F.col("in")), "left").drop("in")
    again = F.col("again") != F.coalesce(F.col("place") == F.col("switch"), F.lit(False))
    copies = F.when((F.col("size") > 0) & (F.col("target") > 0), F.col("whole") + again.cast("int")).otherwise(0).cast("int")
    demand = lambda i: (i * F.col("source_size") + F.col("start")) / F.col("target") * F.col("weight")
    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), F.greatest(copies - 1, F.lit(0))),
                                               lambda i: _progress(F.col("segments"), demand(i)))
                       ).otherwise(F.array().cast("array<double>"))
    return mixed.select(*rows_of.values(), "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                        F.coalesce("target", F.lit(0.0)).alias("target"),
                        (copies * F.col("size")).cast("long").alias("taken"), positions.alias("positions")), rows_of


def plan_mix(docs: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with size, source_size, target, taken and positions, one row per input row.

    ``schedule`` holds one row per source (NULL is a source too) with ``knots``, an array of (at, weight) from
    0 to 1 in order. ``taken`` is the words the mix takes of a document, repeats
    counted, and ``positions`` the training progress (0 to 1) of each repeat. Documents without words, and all of
    sources without weight, have no target to fill: their ``taken`` is 0. Wholly
    repeated rows are taken alike. Running again gives the same mix. Columns of ``docs`` that bear
    the name of an added one are replaced; all others keep their values.
    """
    planned, of = _planned(docs, schedule, max_repeats)
    added = {name: F.col(name) for name in planned.columns[len(of):]}
    return planned.select(*[value.alias(name) for name, value in (of | added).items()])


def ramped_schedule(docs: DataFrame) -> DataFrame:
    """A schedule for every source: by name (NULL last) they weigh 1, 2, 3 and so on in turn;
    every other one starts strong and fades, the rest grow."""
    named = docs.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight, tilt = F.col("rank") % 3 + 1.0, F.when(F.col("rank") % 2 == 0, 0.5).otherwise(-0.5)
    knot = lambda at, w: F.struct(F.lit(at).alias("at"), w.alias("weight"))
    return named.withColumn("rank", rank).select("source", F.array(
        knot(0.0, weight * (1 + tilt)), knot(1.0, weight * (1 - tilt))).alias("knots"))


def in_training_order(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, sorted by training
    position: the first file is read first."""
    planned, of = _planned(docs, schedule, MAX_REPEATS)
    return (planned.select(*of.values(), F.explode("positions").alias("position")).orderBy("position", of["doc_id"])
            .select(*[value.alias(name) for name, value in of.items()]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by :func:`ramped_schedule`, sorted by first training position."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    planned = plan_mix(docs.select("doc_id", "source", "text"), ramped_schedule(docs)).drop("source", "text")
    return planned.orderBy(F.try_element_at("positions", F.lit(1)), "doc_id")
