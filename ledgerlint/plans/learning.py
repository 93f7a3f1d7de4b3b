"""Learned rules: deal-size amount thresholds and channel rules mined from stored values.

Both learn from aggregated counts rather than from rows: amounts are binned on a
log scale and channel attributes are grouped, so the training data shuffled is a
small table of (key, bin or attributes, label, count) whatever the data size. The
learned rules are then applied back to the rows to flag the ones they disagree with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import live, not_blank, trimmed
from ..session import checkpointed
from ..sources.parquet import tables_of
from .common import Tables
from .dealsize import seller_rows
from .roadmap import DEFAULT_CHANNEL_RULES, ChannelRules, owner_links

SIZES = ["SMALL", "MEDIUM", "LARGE"]
BINS_PER_DECADE = 20


def _bin(amount) -> F.Column:
    """Log-scale bin of a non-negative amount (20 bins per power of ten)."""
    return F.floor(F.log10(F.greatest(amount.cast("double"), F.lit(1.0))) * BINS_PER_DECADE).cast("int")


def _bin_floor(b) -> F.Column:
    return F.pow(F.lit(10.0), b.cast("double") / BINS_PER_DECADE)


def deal_amounts(t: Tables) -> DataFrame:
    """Per (opportunity, revenue type, deal-size group): the owners' summed seller amount and
    the size most owners carry (UNA and NULL sizes excluded)."""
    owners = seller_rows(t).where((F.col("lio_indc") == 1) & F.col("dealsize").isin(*SIZES))
    keys = ["opportunity_id", "revenue_type", "group_id"]
    per_size = owners.groupBy(*keys, "dealsize").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("seller_amount_usd").alias("_amount"))
    return per_size.groupBy(*keys).agg(
        F.sum("_amount").alias("deal_amount"),
        F.max_by("dealsize", F.struct("_n", "dealsize")).alias("stored_size"))


def fit_size_thresholds(deals: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` key, two amount thresholds (SMALL below ``medium_from``, LARGE from
    ``large_from``) that misclassify the fewest deals, searched over log-scale bin edges.

    Each threshold minimises (deals of smaller sizes at or above it) + (deals of larger
    sizes below it), from cumulative counts over the sorted bins of one key.
    """
    rank = F.when(F.col("stored_size") == "SMALL", 0).when(F.col("stored_size") == "MEDIUM", 1).otherwise(2)
    hist = deals.where(F.col("deal_amount").isNotNull()).groupBy(
        *by, _bin(F.col("deal_amount")).alias("bin")).agg(
        *[F.sum((rank == i).cast("long")).alias(f"n{i}") for i in range(3)])
    # An empty bin above the highest one lets a threshold lie above every deal.
    hist = hist.unionByName(hist.groupBy(*by).agg((F.max("bin") + 1).alias("bin"), *[
        F.lit(0).cast("long").alias(f"n{i}") for i in range(3)]))
    w = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(*by)
    cum = hist.select(*by, "bin",
                      *[F.coalesce(F.sum(f"n{i}").over(w), F.lit(0)).alias(f"below{i}") for i in range(3)],
                      *[F.sum(f"n{i}").over(totals).alias(f"all{i}") for i in range(3)])
    # threshold at the lower edge of `bin`: rows below it are the cumulative counts
    err_medium = (F.col("all0") - F.col("below0")) + (F.col("below1") + F.col("below2"))
    err_large = (F.col("all0") + F.col("all1") - F.col("below0") - F.col("below1")) + F.col("below2")
    best = cum.groupBy(*by).agg(
        F.min_by("bin", F.struct(err_medium, "bin")).alias("_medium_bin"),
        F.min_by("bin", F.struct(err_large, "bin")).alias("_large_bin"))
    return best.select(*by, _bin_floor(F.col("_medium_bin")).alias("medium_from"),
                       _bin_floor(F.greatest("_large_bin", "_medium_bin")).alias("large_from"))


def apply_size_thresholds(deals: DataFrame, thresholds: DataFrame, by: list[str]) -> DataFrame:
    j = deals.join(thresholds, by, "inner")
    amount = F.col("deal_amount").cast("double")
    fitted = (F.when(amount < F.col("medium_from"), "SMALL")
              .when(amount < F.col("large_from"), "MEDIUM").otherwise("LARGE"))
    return j.withColumn("fitted_size", fitted)


def dealsize_threshold_fit_check(t: Tables) -> DataFrame:
    """Deals whose stored owner deal size disagrees with amount thresholds learned per
    revenue type and deal-size group from all deals' summed owner amounts."""
    by = ["revenue_type", "group_id"]
    # Deals are both the training data and the rows checked: computed once, one row per deal.
    deals = checkpointed(deal_amounts(t))
    fitted = apply_size_thresholds(deals, fit_size_thresholds(deals, by), by)
    return (fitted.where(F.col("fitted_size") != F.col("stored_size"))
            .select("opportunity_id", "revenue_type", "group_id", "deal_amount", "stored_size",
                    "fitted_size", "medium_from", "large_from"))


def dealsize_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealsize_threshold_fit_check(tables_of(spark, data_dir))


FEATURES = ["partner", "role", "brand"]


def channel_examples(t: Tables) -> DataFrame:
    """Live seller facts with a stored channel, described by the attributes the channel
    rules use: the opportunity's partner flag and the owner node's role and brand."""
    f = t["forecast_roadmap"].where(live() & F.col("misc.channel_id").isNotNull() & not_blank("revenue_type"))
    f = f.select(F.col("id").alias("rm_id"), F.col("misc.channel_id").alias("channel"))
    r = t["roadmaps"].where(live()).select(F.col("id").alias("rm_id"), "rli_id", "opportunity_id")
    rli = t["revenue_line_items"].where(live()).select(F.col("id").alias("rli_id"), "assigned_user_id")
    opp = t["opportunities"].where(live()).select(
        F.col("id").alias("opportunity_id"), (trimmed("assigned_bp_id") != "").alias("partner"))
    owners = owner_links(t).select("owner_user_id", trimmed("forecasting_role").alias("role"),
                                   trimmed("brand_version").alias("brand"))
    j = f.join(r, "rm_id").join(rli, "rli_id").join(opp, "opportunity_id")
    return j.join(owners, j["assigned_user_id"] == owners["owner_user_id"]).select(
        "rm_id", *FEATURES, "channel")


def mine_channel_rules(examples: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per attribute combination, the most frequent stored channel with its support and
    confidence (share of the combination's rows carrying that channel)."""
    counts = examples.groupBy(*FEATURES, "channel").agg(F.count(F.lit(1)).alias("_n"))
    rules = counts.groupBy(*FEATURES).agg(
        F.sum("_n").alias("rows"), F.max_by("channel", F.struct("_n", "channel")).alias("learned_channel"),
        F.max("_n").alias("_top"))
    return (rules.where(F.col("rows") >= min_rows)
            .select(*FEATURES, "learned_channel", "rows",
                    (F.col("_top") / F.col("rows")).alias("confidence")))


def channel_rule_mining_check(t: Tables) -> DataFrame:
    """Roadmaps whose stored channel disagrees with the channel rule mined from all
    roadmaps sharing their partner flag, owner role and owner brand."""
    # The examples (a five-table join) are mined and then checked: computed once.
    examples = checkpointed(channel_examples(t))
    rules = mine_channel_rules(examples)
    rules = rules.select(*[F.col(c).alias("r_" + c) for c in FEATURES], "learned_channel",
                         "confidence", "rows")
    j = examples.join(rules, [examples[c].eqNullSafe(rules["r_" + c]) for c in FEATURES])
    return (j.where(F.col("channel") != F.col("learned_channel"))
            .select("rm_id", "partner", "role", "brand",
                    F.col("channel").alias("stored_channel"), "learned_channel", "confidence",
                    F.col("rows").alias("rule_rows")))


def channel_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_rule_mining_check(tables_of(spark, data_dir))


def compare_mined_with_declared(examples: DataFrame, rules: ChannelRules = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Attribute combinations whose mined channel differs from the declared rules' channel.

    ``examples`` holds the ``FEATURES`` and the stored ``channel`` per row. Rows are
    first counted per (combination, stored channel), a table whose size is bounded by
    the attribute values, not by the data; the mined channel is the most frequent one
    (ties to the greater name) and ``declared_share`` the share of rows that already
    carry the declared channel.
    """
    counts = examples.groupBy(*FEATURES, "channel").agg(F.count(F.lit(1)).alias("_n"))
    declared = rules.channel(F.when(F.col("partner"), F.lit("partner")).otherwise(F.lit("")),
                             F.col("role"), F.col("brand"))
    counts = counts.withColumn("declared_channel", declared)
    per_combination = counts.groupBy(*FEATURES, "declared_channel").agg(
        F.sum("_n").alias("rows"),
        F.max_by("channel", F.struct("_n", "channel")).alias("learned_channel"),
        F.max("_n").alias("_top"),
        F.sum(F.when(F.col("channel") == F.col("declared_channel"), F.col("_n")).otherwise(0))
        .alias("_declared_rows"))
    return (per_combination.where(F.col("learned_channel") != F.col("declared_channel"))
            .select(*FEATURES, "declared_channel", "learned_channel", "rows",
                    (F.col("_top") / F.col("rows")).alias("confidence"),
                    (F.col("_declared_rows") / F.col("rows")).alias("declared_share")))


def channel_rules_mined_vs_declared_check(t: Tables, rules: ChannelRules = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Where the channel rule mined from stored channels disagrees with the declared
    ordered rules, per partner flag, owner role and owner brand: a review list for the
    rule table (a wrong declared rule shows up as a high-confidence disagreement)."""
    return compare_mined_with_declared(channel_examples(t), rules)


def channel_rules_mined_vs_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_rules_mined_vs_declared_check(tables_of(spark, data_dir))
