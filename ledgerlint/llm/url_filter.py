"""Filter page captures by dated URL lists.

A list's history says when an entry was added or removed. The history becomes validity
intervals, and each capture is judged by the entries that were active on the day it was
fetched. An entry names a domain (with all hosts below it) or a URL prefix that ends at a
path segment; the longest active entry decides, and an allowing entry outweighs a
blocking one of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def validity_intervals(history: DataFrame) -> DataFrame:
    """(entry, action, category, valid_from, valid_to) from (entry, action, category, listed, changed_on).

    ``listed`` is true where the entry was added on that day and false where it was
    removed; of several changes in a day, an addition counts. ``valid_to`` is exclusive and NULL while
    the entry is active. Days without a change of state make no interval. Rows with a NULL entry, action or
    day are ignored. Repeats of a day are combined before the sort, so one
    entry's history is never longer than its days.
    """
    keys = ["entry", "action", "category"]
    days = (history.where("entry is not null and action is not null and changed_on is not null")
            .withColumn("entry", F.lower("entry")).groupBy(*keys, "changed_on")
            .agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed")))
    order = Window.partitionBy(*keys).orderBy("changed_on")
    changes = (days.withColumn("was", F.coalesce(F.lag("listed").over(order), F.lit(False)))
               .where(F.col("listed") != F.col("was")))
    return (changes.withColumn("valid_to", F.lead("changed_on").over(order)).where("listed")
            .select(*keys, F.col("changed_on").alias("valid_from"), "valid_to"))


def url_address(url: Column) -> Column:
    """Host and path in the form that entries use: lower-case, without scheme, user, port,
    query, fragment and trailing slash. NULL where the URL has no host."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|^//", "")
    address = F.regexp_replace(F.regexp_replace(rest, r"[?#].*$", ""), r"/+$", "")
    plain = F.regexp_replace(F.regexp_replace(address, r"^[^/@]*@", ""), r"^([^/:]*):[0-9]*", "$1")
    return F.when(plain.rlike(r"^[^/]"), plain)


def _names(address: Column) -> Column:
    """Every entry that could match an address: the host with its parent domains, and the
    host with each leading part of the path."""
    labels = F.split(F.substring_index(address, "/", 1), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    segments = F.split(address, "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(segments)),
                        lambda i: F.array_join(F.slice(segments, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(captures: DataFrame, history: DataFrame, url: str = "url",
                    fetched_on: str = "fetched_on") -> DataFrame:
    """``captures`` with kept, entry and category: the entry that decided, NULL where none was active.

    Captures whose URL is NULL or has no host, or whose day is NULL, match no entry and are
    kept. Every row stays, repeats included. Equal addresses fetched on one day are judged once, and the lookups of
    a common domain are spread by the join like those of any other large key.
    """
    address = url_address(F.col(url))
    visits = captures.select(address.alias("address"), F.col(fetched_on).alias("day")).where(
        "address is not null and day is not null").distinct()
    intervals = validity_intervals(history)
    active = (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    allows = F.col("action") == "allow"
    strength = F.struct(F.length("entry"), allows, "category")
    judged = (visits.withColumn("entry", F.explode(_names(F.col("address")))).join(intervals, "entry").where(active)
              .groupBy("address", "day")
              .agg(F.max_by(F.struct("entry", "category", allows.alias("allows")), strength).alias("verdict")))
    judged = judged.select(F.col("address").alias("_address"), F.col("day").alias("_day"), "verdict")
    return (captures.drop("kept", "entry", "category")
            .join(judged, (address == F.col("_address")) & (F.col(fetched_on) == F.col("_day")), "left")
            .withColumns({"kept": F.coalesce("verdict.allows", F.lit(True)), "entry": F.col("verdict.entry"),
                          "category": F.col("verdict.category")}).drop("_address", "_day", "verdict"))
