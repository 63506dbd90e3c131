"""Event-level jobs and traffic reports over the landed ad events.

Each job reads ``ad_events`` under ``root``; all but ``dedupe_events`` keep
complete events (unix_time, category_id, ip and typeID present) once per
event id. Times are epoch seconds taken as given; hours and minutes are
aligned to multiples of 3600 s and 60 s since the epoch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.timebuckets import floor_to, instant
from botsieve.operators.reports import top_k_per_group
from botsieve.operators.windows import within_timestamps
from botsieve.sources.tables import AD_EVENTS, events, read_table

LATE_AFTER_SECONDS = 600
TOP_IPS_PER_HOUR = 10

CLEAN_EVENTS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) event_id, unix_time, category_id, ip, typeID, arrival_time,
              CAST(typeID = 'click' AS BIGINT) AS clicks, 1 - CAST(typeID = 'click' AS BIGINT) AS views
       FROM ad_events
       WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL)"""

DEDUPE_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, unix_time, category_id, ip, typeID, arrival_time FROM ad_events"""

ACTION_COUNTERS_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT event_id, unix_time, category_id, ip, clicks, views FROM ev"""

EVENT_TIMESTAMP_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT event_id, unix_time, make_timestamptz(1000000 * (unix_time)) AS event_time FROM ev"""

EVENT_PROFILE_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT ip, unix_time, list_sort(list_distinct(list(category_id))) AS categories,
       SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views
FROM ev GROUP BY ip, unix_time"""

SUM_CLICKS_VIEWS_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT ip, SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views, COUNT(*) AS requests
FROM ev GROUP BY ip"""

DISTINCT_CATEGORIES_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT ip, list_sort(list_distinct(list(category_id))) AS categories, COUNT(DISTINCT category_id) AS n_categories
FROM ev GROUP BY ip"""

IP_ACTIVITY_SUMMARY_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT ip, COUNT(*) AS requests, SUM(clicks)::BIGINT AS clicks, make_timestamptz(1000000 * (MIN(unix_time))) AS first_seen,
       make_timestamptz(1000000 * (MAX(unix_time))) AS last_seen, COUNT(DISTINCT category_id) AS n_categories,
       COUNT(DISTINCT unix_time // 60) AS active_minutes
FROM ev GROUP BY ip"""

HOURLY_TRAFFIC_REPORT_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT make_timestamptz(1000000 * (unix_time - ((unix_time % 3600) + 3600) % 3600)) AS hour, COUNT(*) AS requests,
       SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views, COUNT(DISTINCT ip) AS distinct_ips,
       SUM(clicks) / COUNT(*) AS click_share
FROM ev GROUP BY 1"""

CATEGORY_CLICK_RATE_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT category_id, COUNT(*) AS requests, SUM(clicks)::BIGINT AS clicks, SUM(clicks) / COUNT(*) AS click_share,
       COUNT(DISTINCT ip) AS distinct_ips
FROM ev GROUP BY category_id"""

TOP_IPS_PER_HOUR_SQL = "WITH" + CLEAN_EVENTS_SQL + """,
per AS (SELECT unix_time - ((unix_time % 3600) + 3600) % 3600 AS h, ip, COUNT(*) AS requests FROM ev GROUP BY 1, 2),
ranked AS (SELECT h, ip, requests,
                  row_number() OVER (PARTITION BY h ORDER BY requests DESC, encode(ip) ASC) AS rank FROM per)
SELECT make_timestamptz(1000000 * (h)) AS hour, rank::INTEGER AS rank, ip, requests FROM ranked WHERE rank <= 10"""

EXPORT_EVENTS_JSON_LINES_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT event_id, json_object('unix_time', unix_time, 'category_id', category_id, 'ip', ip, 'typeID', typeID)::VARCHAR AS line
FROM ev"""

LATE_EVENTS_AUDIT_SQL = "WITH" + CLEAN_EVENTS_SQL + """
SELECT event_id, ip, unix_time, arrival_time, (epoch_us(arrival_time) - unix_time * 1000000) / 1e6 AS lag_seconds
FROM ev WHERE epoch_us(arrival_time) - unix_time * 1000000 > 600000000"""


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """The landed event table with redelivered copies removed: one row per event id,
    nothing else dropped."""
    return read_table(spark, root, AD_EVENTS).distinct()


def action_counters(spark: SparkSession, root: str) -> DataFrame:
    """Each event with click and view counters (exactly 'click' is a click)."""
    return events(spark, root, "unix_time", "category_id", "ip", "clicks", "views")


def event_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each event's epoch-second number as an event-time timestamp, null where no timestamp can hold it."""
    return events(spark, root, "unix_time").select("event_id", "unix_time", instant("unix_time").alias("event_time"))


def event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per ip and second of event time: sorted distinct categories, clicks and views."""
    return (events(spark, root).groupBy("ip", "unix_time")
            .agg(F.sort_array(F.collect_set("category_id")).alias("categories"),
                 F.sum("clicks").alias("clicks"), F.sum("views").alias("views")))


def sum_clicks_views(spark: SparkSession, root: str) -> DataFrame:
    """Total clicks, views and requests per ip over the whole log."""
    return (events(spark, root, "ip", "clicks", "views").groupBy("ip")
            .agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
                 F.count(F.lit(1)).alias("requests")))


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """The exact sorted set of categories each ip requested, and its size."""
    per = (events(spark, root, "ip", "category_id").groupBy("ip")
           .agg(F.sort_array(F.collect_set("category_id")).alias("categories")))
    return per.select("ip", "categories", F.size("categories").cast("bigint").alias("n_categories"))


def ip_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity line per ip: volume, clicks, first and last seen, category
    spread and active minutes. Times that no timestamp can hold are not seen first or last."""
    ev = events(spark, root)
    seen = F.when(within_timestamps("unix_time"), F.col("unix_time"))
    return (ev.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("clicks").alias("clicks"),
                 F.timestamp_seconds(F.min(seen)).alias("first_seen"),
                 F.timestamp_seconds(F.max(seen)).alias("last_seen"),
                 F.countDistinct("category_id").alias("n_categories"),
                 F.countDistinct(F.call_function("div", F.col("unix_time"), F.lit(60))).alias("active_minutes")))


def hourly_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour: requests, clicks, views, distinct addresses, click share.
    Events at times that no timestamp can hold belong to no hour."""
    per = (events(spark, root, "ip", "unix_time", "clicks", "views").where(within_timestamps("unix_time")).groupBy(floor_to("unix_time", 3600).alias("h"))
           .agg(F.count(F.lit(1)).alias("requests"), F.sum("clicks").alias("clicks"),
                F.sum("views").alias("views"), F.countDistinct("ip").alias("distinct_ips")))
    return per.select(F.timestamp_seconds("h").alias("hour"), "requests", "clicks", "views", "distinct_ips",
                      (F.col("clicks") / F.col("requests")).alias("click_share"))


def category_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per content category: requests, clicks, click share and distinct addresses."""
    per = (events(spark, root, "ip", "category_id", "clicks").groupBy("category_id")
           .agg(F.count(F.lit(1)).alias("requests"), F.sum("clicks").alias("clicks"),
                F.countDistinct("ip").alias("distinct_ips")))
    return per.select("category_id", "requests", "clicks", (F.col("clicks") / F.col("requests")).alias("click_share"),
                      "distinct_ips")


def top_ips_per_hour(spark: SparkSession, root: str, k: int = TOP_IPS_PER_HOUR) -> DataFrame:
    """The ``k`` busiest addresses of each event-time hour (ties by ip in byte order)."""
    per = (events(spark, root, "ip", "unix_time").where(within_timestamps("unix_time"))
           .groupBy(floor_to("unix_time", 3600).alias("h"), "ip")
           .agg(F.count(F.lit(1)).alias("requests")))
    order = [F.col("requests").desc(), F.encode(F.col("ip"), "UTF-8").asc()]
    ranked = top_k_per_group(per, ["h"], order, k, salt_on="ip")
    return ranked.select(F.timestamp_seconds("h").alias("hour"), F.col("rank").cast("int"), "ip", "requests")


def late_events_audit(spark: SparkSession, root: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events that reached the bus more than ``late_after`` seconds after their event time."""
    ev = events(spark, root, "ip", "unix_time", "arrival_time")
    # decimals, since client times may be near the limits of 64 bits
    lag_us = (F.unix_micros("arrival_time").cast("decimal(20,0)")
              - F.col("unix_time").cast("decimal(20,0)") * F.lit(1_000_000).cast("decimal(7,0)"))
    return (ev.withColumn("_lag_us", lag_us)
            .where(F.col("_lag_us") > F.lit(late_after * 1_000_000))
            .select("event_id", "ip", "unix_time", "arrival_time",
                    (F.col("_lag_us").cast("double") / F.lit(1e6)).alias("lag_seconds")))


def arrival_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery delay per arrival hour.

    ``percentile_approx`` keeps a mergeable sketch per hour, so the work is one
    partial aggregation per task and a small merge; its rank error is about
    1/``accuracy`` of the hour's events.
    """
    ev = events(spark, root, "unix_time", "arrival_time")
    arrival_us = F.unix_micros("arrival_time")
    lag = F.try_subtract(arrival_us, F.try_multiply(F.col("unix_time"), F.lit(1_000_000).cast("bigint"))) / F.lit(1e6)
    per = (ev.select(floor_to(arrival_us, 3_600_000_000).alias("h"), lag.alias("lag"))
           .groupBy("h")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q")))
    return per.select(F.timestamp_micros("h").alias("hour"), "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def distinct_ips_per_minute(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per event-time minute: exact requests and an approximate count of distinct
    addresses (HyperLogLog++, relative standard deviation ``rsd``), never above
    the request count."""
    per = (events(spark, root, "ip", "unix_time").where(within_timestamps("unix_time")).groupBy(floor_to("unix_time", 60).alias("m"))
           .agg(F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("ip", rsd).alias("approx_ips")))
    return per.select(F.timestamp_seconds("m").alias("minute"), "requests",
                      F.least(F.col("approx_ips"), F.col("requests")).alias("distinct_ips"))


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events in the bus format: event_id and a JSON object with exactly
    unix_time, category_id, ip and typeID, in that order."""
    ev = events(spark, root, "unix_time", "category_id", "ip", "typeID")
    line = F.to_json(F.struct("unix_time", "category_id", "ip", "typeID"))
    return ev.select("event_id", line.alias("line"))


def write_json_lines(lines: DataFrame, folder: str) -> None:
    """Append the ``line`` column as text files (one JSON object per line) to ``folder``."""
    lines.select("line").write.mode("append").text(folder)


def export_events_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events as JSON lines in the bus event format, one line per event."""
    return export_lines(spark, root)


def export_events_to_folder(spark: SparkSession, root: str, folder: str) -> str:
    """Write the bus-format lines of the landed events into ``folder``."""
    write_json_lines(export_lines(spark, root), folder)
    return os.path.abspath(folder)
