"""Bot detection over windowed profiles: verdicts, flagged windows and rule tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.rules import by_categories, by_ratio, by_volume, is_bot, with_verdicts


def classify(profiles: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Add n_categories, the three rule outcomes and is_bot to windowed profiles."""
    return with_verdicts(profiles.withColumn("n_categories", F.size("categories").cast("bigint")), config)


def flagged(profiles: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Keep only the windows whose profile flags a bot (a HAVING over the window aggregate)."""
    return profiles.where(is_bot("clicks", "views", F.size("categories"), config))


def rule_volume(profiles: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    return (profiles.where(by_volume("clicks", "views", config.max_requests))
            .select("ip", "window_start", (F.col("clicks") + F.col("views")).alias("requests")))


def rule_click_ratio(profiles: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    return (profiles.where(by_ratio("clicks", "views", config.max_ratio))
            .select("ip", "window_start", "clicks", "views"))


def rule_categories(profiles: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    n = F.size("categories").cast("bigint")
    return (profiles.where(by_categories(n, config.max_categories))
            .select("ip", "window_start", n.alias("n_categories")))


def drop_window(flagged_profiles: DataFrame) -> DataFrame:
    """Flagged profiles without their window: an ip repeats once per flagged window."""
    return flagged_profiles.select("ip", "clicks", "views", "categories")


def project_ip(flagged_profiles: DataFrame) -> DataFrame:
    """Only the address of each flagged window, as blocklist writers receive it."""
    return flagged_profiles.select("ip")


def distinct_bot_ips(flagged_profiles: DataFrame) -> DataFrame:
    """One row per flagged address: how many windows flagged it and the earliest."""
    return (flagged_profiles.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("n_windows"), F.min("window_start").alias("first_window_start")))


def rule_hit_counts(classified: DataFrame) -> DataFrame:
    """Flagged windows and distinct addresses per rule, and for any rule.

    One pass: each window is unpivoted into the rules it trips, then counted.
    Exactly four rows come out, with zeros for rules that never fire.
    """
    hits = classified.select(
        "ip",
        F.explode(F.array(
            F.when(F.col("by_volume"), F.lit("volume")),
            F.when(F.col("by_ratio"), F.lit("ratio")),
            F.when(F.col("by_categories"), F.lit("categories")),
            F.when(F.col("is_bot"), F.lit("any")))).alias("rule"))
    counted = (hits.where(F.col("rule").isNotNull()).groupBy("rule")
               .agg(F.count(F.lit(1)).alias("windows"), F.countDistinct("ip").alias("ips")))
    spark = classified.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(("volume", "ratio", "categories", "any"))],
                                  "rule string, rule_order int")
    return (rules.join(counted, "rule", "left")
            .select("rule", F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
                    F.coalesce("ips", F.lit(0)).cast("bigint").alias("ips"))
            )
