"""Event-time detection jobs over the landed ad events.

Each job reads the ``ad_events`` table under ``root``, keeps complete events
once per event id, profiles every address per 10-minute window sliding by one
minute, and reports profiles, verdicts or flagged windows. The SQL constants
state the same results for DuckDB over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.timebuckets import floor_to, pane_width
from botsieve.operators import detection as det
from botsieve.operators.windows import event_pane, micros_profiles, millisecond_profiles, sliding_profiles, with_window_times
from botsieve.sources.tables import complete_events, event_partitions, events

# Complete ad events, one row per event id, with click and view counters.
CLEAN_EVENTS_SQL = """
clean_events AS (
    SELECT DISTINCT ON (event_id) event_id, unix_time, category_id, ip, typeID, arrival_time,
           CAST(typeID = 'click' AS BIGINT) AS clicks,
           1 - CAST(typeID = 'click' AS BIGINT) AS views
    FROM ad_events
    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL
)"""

# Per ip and 600 s window sliding by 60 s (event time): clicks, views, sorted categories.
EVENT_WINDOWS_SQL = CLEAN_EVENTS_SQL + """,
event_windows AS (
    SELECT ip, window_start, SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views,
           list_sort(list_distinct(list(category_id))) AS categories
    FROM (SELECT ip, clicks, views, category_id,
                 (unix_time - ((unix_time % 60) + 60) % 60) - 60 * k AS window_start
          FROM clean_events, range(10) r(k))
    GROUP BY ip, window_start
)"""

WINDOW_EVENT_TIME_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, make_timestamptz(1000000 * (window_start + 600)) AS window_end,
       clicks, views, categories
FROM event_windows"""

BOT_RULE_SQL = "(clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR len(categories) > 5)"

FLAGGED_WINDOWS_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, make_timestamptz(1000000 * (window_start + 600)) AS window_end,
       clicks, views, categories
FROM event_windows WHERE """ + BOT_RULE_SQL

RULE_VOLUME_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, clicks + views AS requests
FROM event_windows WHERE clicks + views > 1000"""

RULE_CLICK_RATIO_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, clicks, views
FROM event_windows WHERE clicks // greatest(views, 1) > 5"""

RULE_CATEGORIES_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, len(categories)::BIGINT AS n_categories
FROM event_windows WHERE len(categories) > 5"""

CLASSIFY_BOTS_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, clicks, views,
       len(categories)::BIGINT AS n_categories,
       clicks + views > 1000 AS by_volume,
       clicks // greatest(views, 1) > 5 AS by_ratio,
       len(categories) > 5 AS by_categories,
       """ + BOT_RULE_SQL + """ AS is_bot
FROM event_windows"""

DROP_WINDOW_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, clicks, views, categories FROM event_windows WHERE """ + BOT_RULE_SQL

PROJECT_IP_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip FROM event_windows WHERE """ + BOT_RULE_SQL

DISTINCT_BOT_IPS_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, COUNT(*) AS n_windows, make_timestamptz(1000000 * (MIN(window_start))) AS first_window_start
FROM event_windows WHERE """ + BOT_RULE_SQL + """
GROUP BY ip"""

FIRST_DETECTION_PER_IP_SQL = "WITH" + EVENT_WINDOWS_SQL + """,
first_flag AS (SELECT ip, MIN(window_start) + 600 AS first_flag_end FROM event_windows
               WHERE """ + BOT_RULE_SQL + """ GROUP BY ip),
first_seen AS (SELECT ip, MIN(unix_time) AS first_seen FROM clean_events GROUP BY ip)
SELECT f.ip, make_timestamptz(1000000 * (s.first_seen)) AS first_seen, make_timestamptz(1000000 * (f.first_flag_end)) AS first_flag_end,
       f.first_flag_end - s.first_seen AS seconds_to_flag
FROM first_flag f JOIN first_seen s USING (ip)"""

RULE_HIT_COUNTS_SQL = "WITH" + EVENT_WINDOWS_SQL + """,
verdicts AS (
    SELECT ip, clicks + views > 1000 AS v, clicks // greatest(views, 1) > 5 AS r,
           len(categories) > 5 AS c FROM event_windows),
hits AS (
    SELECT 'volume' AS rule, ip FROM verdicts WHERE v
    UNION ALL SELECT 'ratio', ip FROM verdicts WHERE r
    UNION ALL SELECT 'categories', ip FROM verdicts WHERE c
    UNION ALL SELECT 'any', ip FROM verdicts WHERE v OR r OR c)
SELECT rules.rule, COALESCE(COUNT(hits.ip), 0)::BIGINT AS windows,
       COALESCE(COUNT(DISTINCT hits.ip), 0)::BIGINT AS ips
FROM (VALUES ('volume'), ('ratio'), ('categories'), ('any')) rules(rule)
LEFT JOIN hits USING (rule)
GROUP BY rules.rule"""

CLICK_RATE_SQL = "WITH" + EVENT_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * (window_start)) AS window_start, clicks, clicks + views AS requests,
       clicks / 10.0 AS clicks_per_minute, clicks / (clicks + views) AS click_share
FROM event_windows"""

# Windows over arrival_time (microseconds), 600 s sliding by 60 s.
WINDOW_ARRIVAL_TIME_SQL = "WITH" + CLEAN_EVENTS_SQL + """,
arr AS (SELECT ip, clicks, views, category_id, epoch_us(arrival_time) AS t FROM clean_events),
wins AS (
    SELECT ip, window_start, SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views,
           list_sort(list_distinct(list(category_id))) AS categories
    FROM (SELECT ip, clicks, views, category_id,
                 (t - ((t % 60000000) + 60000000) % 60000000) - 60000000 * k AS window_start
          FROM arr, range(10) r(k))
    GROUP BY ip, window_start)
SELECT ip, make_timestamptz(window_start) AS window_start, make_timestamptz(window_start + 600000000) AS window_end,
       clicks, views, categories
FROM wins"""

# Windows when unix_time is read as milliseconds.
WINDOW_MILLISECOND_READING_SQL = "WITH" + CLEAN_EVENTS_SQL + """,
arr AS (SELECT ip, clicks, views, category_id, unix_time * 1000 AS t FROM clean_events),
wins AS (
    SELECT ip, window_start, SUM(clicks)::BIGINT AS clicks, SUM(views)::BIGINT AS views,
           list_sort(list_distinct(list(category_id))) AS categories
    FROM (SELECT ip, clicks, views, category_id,
                 (t - ((t % 60000000) + 60000000) % 60000000) - 60000000 * k AS window_start
          FROM arr, range(10) r(k))
    GROUP BY ip, window_start)
SELECT ip, make_timestamptz(window_start) AS window_start, make_timestamptz(window_start + 600000000) AS window_end,
       clicks, views, categories
FROM wins"""


def _event_windows(spark: SparkSession, root: str, config: DetectionConfig = DEFAULT) -> DataFrame:
    ev = events(spark, root, "ip", "category_id", "clicks", "views", near={"pane_start": event_pane(config)})
    return with_window_times(sliding_profiles(ev, "pane_start", config.window_seconds, config.slide_seconds,
                                              partitions=event_partitions(spark, root)), config)


def _arrival_windows(spark: SparkSession, root: str, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Profiles per ip and window of arrival time, to the microsecond."""
    pane = floor_to(F.unix_micros("arrival_time"), pane_width(config.window_seconds, config.slide_seconds) * 1_000_000)
    ev = events(spark, root, "ip", "category_id", "clicks", "views", near={"pane_start": pane})
    return micros_profiles(ev, "pane_start", config, event_partitions(spark, root))


def window_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Profile per ip and 10-minute event-time window sliding by one minute."""
    return _event_windows(spark, root)


def window_arrival_time(spark: SparkSession, root: str) -> DataFrame:
    """Profile per ip and 10-minute arrival-time window, as an ingestion-time path sees it."""
    return _arrival_windows(spark, root)


def window_millisecond_reading(spark: SparkSession, root: str) -> DataFrame:
    """Event-time profiles with unix_time read as milliseconds (compatibility with
    detectors that pass epoch seconds to a millisecond timestamp)."""
    return millisecond_profiles(events(spark, root))


def rule_volume(spark: SparkSession, root: str) -> DataFrame:
    """IP windows with more than 1000 requests."""
    return det.rule_volume(_event_windows(spark, root))


def rule_click_ratio(spark: SparkSession, root: str) -> DataFrame:
    """IP windows whose whole-number click-to-view ratio is above 5."""
    return det.rule_click_ratio(_event_windows(spark, root))


def rule_categories(spark: SparkSession, root: str) -> DataFrame:
    """IP windows with more than 5 distinct categories."""
    return det.rule_categories(_event_windows(spark, root))


def classify_bots(spark: SparkSession, root: str) -> DataFrame:
    """Every IP window with its three rule outcomes and the overall verdict."""
    return det.classify(_event_windows(spark, root)).select(
        "ip", "window_start", "clicks", "views", "n_categories",
        "by_volume", "by_ratio", "by_categories", "is_bot")


def filter_bots(spark: SparkSession, root: str) -> DataFrame:
    """Only the flagged IP windows, with their profiles."""
    return det.flagged(_event_windows(spark, root))


def drop_window(spark: SparkSession, root: str) -> DataFrame:
    """Flagged profiles without the window."""
    return det.drop_window(det.flagged(_event_windows(spark, root)))


def project_ip(spark: SparkSession, root: str) -> DataFrame:
    """The address of each flagged window."""
    return det.project_ip(det.flagged(_event_windows(spark, root)))


def distinct_bot_ips(spark: SparkSession, root: str) -> DataFrame:
    """One row per flagged address."""
    return det.distinct_bot_ips(det.flagged(_event_windows(spark, root)))


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Windows and addresses flagged by each rule and by any rule."""
    return det.rule_hit_counts(det.classify(_event_windows(spark, root)))


def first_detection_per_ip(spark: SparkSession, root: str) -> DataFrame:
    """Per flagged address: first event, end of the first flagged window, and the delay."""
    first_flag = (det.flagged(_event_windows(spark, root)).groupBy("ip")
                  .agg(F.min("window_end").alias("first_flag_end")))
    first_seen = complete_events(spark, root).groupBy("ip").agg(F.min("unix_time").alias("first_seen_s"))
    return (first_flag.join(first_seen, "ip")
            .select("ip", F.timestamp_seconds("first_seen_s").alias("first_seen"), "first_flag_end",
                    (F.unix_seconds("first_flag_end") - F.col("first_seen_s")).alias("seconds_to_flag")))


def click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per ip and window: clicks, requests, clicks per minute and click share."""
    w = _event_windows(spark, root)
    requests = F.col("clicks") + F.col("views")
    minutes = DEFAULT.window_seconds / 60.0
    return w.select("ip", "window_start", "clicks", requests.alias("requests"),
                    (F.col("clicks") / F.lit(minutes)).alias("clicks_per_minute"),
                    (F.col("clicks") / requests).alias("click_share"))


def path_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Addresses flagged by exactly one of the event-time and arrival-time paths."""
    by_event = det.flagged(_event_windows(spark, root)).select("ip").distinct() \
        .withColumn("event_time", F.lit(True))
    by_arrival = det.flagged(_arrival_windows(spark, root)).select("ip").distinct() \
        .withColumn("arrival_time", F.lit(True))
    both = by_event.join(by_arrival, "ip", "full_outer")
    return (both.where(F.col("event_time").isNull() | F.col("arrival_time").isNull())
            .select("ip", F.when(F.col("event_time").isNotNull(), F.lit("event_time"))
                    .otherwise(F.lit("arrival_time")).alias("flagged_by")))


PATH_DISAGREEMENT_SQL = "WITH" + EVENT_WINDOWS_SQL + """,
arr AS (SELECT ip, clicks, views, category_id, epoch_us(arrival_time) AS t FROM clean_events),
arrival_windows AS (
    SELECT ip, window_start, SUM(clicks) AS clicks, SUM(views) AS views,
           list_distinct(list(category_id)) AS categories
    FROM (SELECT ip, clicks, views, category_id,
                 (t - ((t % 60000000) + 60000000) % 60000000) - 60000000 * k AS window_start
          FROM arr, range(10) r(k))
    GROUP BY ip, window_start),
e AS (SELECT DISTINCT ip FROM event_windows WHERE """ + BOT_RULE_SQL + """),
a AS (SELECT DISTINCT ip FROM arrival_windows WHERE """ + BOT_RULE_SQL + """)
SELECT COALESCE(e.ip, a.ip) AS ip, CASE WHEN e.ip IS NOT NULL THEN 'event_time' ELSE 'arrival_time' END AS flagged_by
FROM e FULL OUTER JOIN a ON e.ip = a.ip
WHERE e.ip IS NULL OR a.ip IS NULL"""
