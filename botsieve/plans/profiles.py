"""Jobs over partial activity profiles from upstream shards.

A partial profile is (ip, second, categories, clicks, views). Merging profiles
is associative and commutative: the union of category sets and the sums of
the counters. Null lists count as empty, null elements are ignored and null
counters count as zero.

Category lists are exploded into elements with their position: the counters
ride on the first element (or on the single row of an empty list), so one
aggregation both sums the counters once per profile and collects the distinct
categories, combining map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT
from botsieve.functions.rules import is_bot
from botsieve.operators.windows import sliding_profiles
from botsieve.sources.tables import profiles

PROFILES_SQL = """
p AS (SELECT DISTINCT ON (profile_id) profile_id, ip, unix_time, shard, categories,
             COALESCE(clicks, 0) AS clicks, COALESCE(views, 0) AS views
      FROM ip_profiles),
elems AS (SELECT ip, unix_time, UNNEST(COALESCE(categories, [])) AS c FROM p)"""

NORMALIZE_PROFILES_SQL = """
SELECT DISTINCT ON (profile_id) profile_id, ip, unix_time, shard,
       list_sort(list_distinct(list_filter(COALESCE(categories, []), lambda x: x IS NOT NULL))) AS categories,
       COALESCE(clicks, 0) AS clicks, COALESCE(views, 0) AS views
FROM ip_profiles"""

MERGE_PROFILES_SQL = "WITH" + PROFILES_SQL + """,
sums AS (SELECT ip, SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views FROM p GROUP BY ip),
cats AS (SELECT ip, list_sort(list(DISTINCT c) FILTER (WHERE c IS NOT NULL)) AS categories FROM elems GROUP BY ip)
SELECT sums.ip, COALESCE(cats.categories, []) AS categories, clicks, views
FROM sums LEFT JOIN cats USING (ip)"""

PROFILE_WINDOWS_SQL = "WITH" + PROFILES_SQL + """,
w_sums AS (SELECT ip, (unix_time - ((unix_time % 60) + 60) % 60) - 60 * k AS ws,
                  SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views
           FROM p, range(10) r(k) GROUP BY 1, 2),
w_cats AS (SELECT ip, (unix_time - ((unix_time % 60) + 60) % 60) - 60 * k AS ws,
                  list_sort(list(DISTINCT c) FILTER (WHERE c IS NOT NULL)) AS categories
           FROM elems, range(10) r(k) GROUP BY 1, 2),
wins AS (SELECT w_sums.ip, w_sums.ws, COALESCE(w_cats.categories, []) AS categories, clicks, views
         FROM w_sums LEFT JOIN w_cats ON w_sums.ip = w_cats.ip AND w_sums.ws = w_cats.ws)"""

ROLLUP_BY_IP_SQL = PROFILE_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * ws) AS window_start, make_timestamptz(1000000 * (ws + 600)) AS window_end,
       categories, clicks, views FROM wins"""

PROFILE_VERDICT_SQL = PROFILE_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * ws) AS window_start, clicks, views, len(categories)::BIGINT AS n_categories,
       (clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR len(categories) > 5) AS is_bot
FROM wins"""


def clean_categories(categories):
    """A category list as a sorted distinct set without nulls (empty for null)."""
    listed = F.coalesce(categories, F.array().cast("array<bigint>"))
    return F.sort_array(F.array_distinct(F.array_compact(listed)))


def profile_elements(df: DataFrame) -> DataFrame:
    """One row per category element; clicks and views kept on the first row of each profile."""
    listed = F.coalesce(F.col("categories"), F.array().cast("array<bigint>"))
    exploded = df.select("ip", "unix_time", "clicks", "views", F.posexplode_outer(listed).alias("pos", "category_id"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.select(
        "ip", "unix_time", "category_id",
        F.when(first, F.coalesce("clicks", F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")).alias("clicks"),
        F.when(first, F.coalesce("views", F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")).alias("views"))


def normalize_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per profile id with categories as a sorted distinct set and missing
    counters as zero."""
    p = profiles(spark, root)
    zero = F.lit(0).cast("bigint")
    return p.select("profile_id", "ip", "unix_time", "shard", clean_categories(F.col("categories")).alias("categories"),
                    F.coalesce("clicks", zero).alias("clicks"), F.coalesce("views", zero).alias("views"))


def merge_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One merged profile per address across all shards and seconds."""
    elems = profile_elements(profiles(spark, root))
    return (elems.groupBy("ip")
            .agg(F.sort_array(F.collect_set("category_id")).alias("categories"),
                 F.sum("clicks").alias("clicks"), F.sum("views").alias("views")))


def _profile_windows(spark: SparkSession, root: str) -> DataFrame:
    elems = profile_elements(profiles(spark, root))
    w = sliding_profiles(elems, "unix_time", DEFAULT.window_seconds, DEFAULT.slide_seconds)
    return w.select("ip", F.timestamp_seconds("window_start").alias("window_start"),
                    F.timestamp_seconds(F.col("window_start") + F.lit(DEFAULT.window_seconds)).alias("window_end"),
                    "categories", "clicks", "views")


def rollup_by_ip(spark: SparkSession, root: str) -> DataFrame:
    """Each address's per-second partial profiles merged into 10-minute windows
    sliding by one minute."""
    return _profile_windows(spark, root)


def profile_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Merged profile per address window with the bot verdict."""
    w = _profile_windows(spark, root)
    n = F.size("categories").cast("bigint")
    return w.select("ip", "window_start", "clicks", "views", n.alias("n_categories"),
                    is_bot("clicks", "views", n, DEFAULT).alias("is_bot"))
