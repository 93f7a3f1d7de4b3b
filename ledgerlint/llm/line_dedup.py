"""Remove boilerplate lines: those that stand on many distinct sites.

Each line hash gets a HyperLogLog sketch of the sites that show it; sketches merge in the
aggregation, whatever the number of documents. Lines whose estimate is close to the limit
have their sites counted exactly. A text without any line of its own is a copy rather than
text with boilerplate around it, and is left whole for document-level deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import set_aside, stored

MIN_SITES = 10
#: Sketches of 2**8 registers have a relative standard error of 6.5 %; the band of exact counts is over three of them.
REGISTERS_LOG2 = 8
BAND = 0.2


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(line) hashes of the lines that stand on at least ``min_sites`` distinct sites. Blank lines
    don't count, nor do rows without a site."""
    shown = docs.select(F.col(site).alias("site"), F.explode(F.array_distinct(F.transform(
        F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _key))).alias("line")).where("site is not null")
    spread = stored(shown.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("site", F.lit(REGISTERS_LOG2)).alias("sites"))
                    .where(F.col("n") >= min_sites)
                    .select("line", F.hll_sketch_estimate("sites").alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - BAND)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + BAND)).select("line")
    exact = (shown.join(near, "line").groupBy("line").agg(F.count_distinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites * (1 + BAND)).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                       length: str | None = None, counted: bool = True) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and their number as ``lines_removed``.

    Every row stays. NULL and empty texts are unchanged, as are texts in which every line that
    is not blank is boilerplate. Equal texts are cut alike. A column named by ``length`` holds the
    texts' lengths and is brought up to date where lines were cut. Other columns keep their
    values whatever their names; only ``lines_removed`` is replaced, unless ``counted`` is false.
    """
    lines = widespread_lines(docs, site, min_sites)
    text_key = F.xxhash64("text")
    # Written first, so that both sides of the join below are plain shuffles and the copies of a
    # very common text can be split among tasks.
    found = stored(docs.select(text_key.alias("text_key"), F.explode(F.transform(_lines(F.col("text")), _key)).alias("line"))
                   .distinct().join(lines, "line").groupBy("text_key").agg(F.collect_set("line").alias("cut")), "line-cuts")
    rows, of = set_aside(docs)
    parts = _lines(of["text"])
    kept = F.filter(parts, lambda x: ~F.array_contains("cut", _key(x)))
    cut = F.col("cut").isNotNull() & F.exists("kept", lambda x: F.trim(x) != "")
    shorter = F.array_join("kept", "\n")
    changed = {"text": F.when(cut, shorter).otherwise(of["text"])}
    if length in of:
        changed[length] = F.when(cut, F.length(shorter)).otherwise(of[length])
    count = {"lines_removed": F.when(cut, F.size(parts) - F.size("kept")).otherwise(0).cast("int")} if counted else {}
    # What was found grows with the documents, so it is shuffled at every size and never broadcast.
    return (rows.withColumn("text_key", F.xxhash64(of["text"])).join(found.hint("merge"), "text_key", "left")
            .withColumn("kept", F.when(F.col("cut").isNotNull(), kept))
            .select(*[value.alias(name) for name, value in (of | changed | count).items()]))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share. Documents made of such lines alone stay whole."""
    return remove_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
