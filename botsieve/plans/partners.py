"""Partner traffic: labels by request rate, invalid traffic per site, category profiles.

Partner events carry an url instead of a category, from which these jobs take the site or
the category. Text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.counters import is_click, with_counters
from botsieve.functions.rules import is_bot
from botsieve.functions.timebuckets import floor_to
from botsieve.operators.blocklist import compact
from botsieve.operators.labels import label, seconds_to_micros
from botsieve.operators.marks import label_by_marks
from botsieve.operators.windows import event_time_profiles
from botsieve.plans.ingest import partner_events
from botsieve.session import cut_lineage
from botsieve.sources.tables import blocklist_rows

DAY = 86_400
LAST_SECOND = 9_223_372_036_854     # of a timestamp


def url_site(url: str) -> Column:
    """The url's host in lower case (A-Z), without user part and port; empty if missing."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(host, r"(?s)\A.*@", ""), r":[0-9]*\z", "")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_category(url: str) -> Column:
    """The number that the url's last path segment of the form ``<digits>-...`` starts with, or null."""
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.regexp_extract(path, r"(?s).*/([0-9]+)-", 1).try_cast("bigint")


def hot_window_ends(events: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Ends of the windows in which an address makes too many requests: ip, window_end (seconds).

    Windows that would end after the last 64-bit second are left out; nothing can follow them.
    """
    per_second = events.groupBy("ip", "unix_time").agg(F.count("*").alias("n"))
    later = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(config.rate_seconds).cast("bigint")))
    ends = per_second.select("ip", "unix_time", "n", later.alias("later")).select(
        "ip", "n", F.try_add("unix_time", "later").alias("window_end"))
    return (ends.where("window_end is not null").groupBy("ip", "window_end").agg(F.sum("n").alias("requests"))
            .where(F.col("requests") > config.rate_limit).select("ip", "window_end"))


def label_by_request_rate(events: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Events (ip, unix_time, ...) with is_bot: whether a burst of the address ended in the last ten minutes."""
    return label_by_marks(events, F.col("unix_time"), hot_window_ends(events, config), "window_end",
                          config.ttl_seconds, config.slide_seconds)


def label_partner_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Every partner event with is_bot, by the request-rate rule over the partner files themselves."""
    events = cut_lineage(partner_events(spark, root, "type", "ip", "unix_time", "url"), "partner-events")
    return label_by_request_rate(events).select(
        "file_name", "line_no", "type", "ip", F.col("unix_time").cast("string").alias("event_time"), "url", "is_bot")


def invalid_traffic_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Requests and clicks per site and UTC day, and how many came from listed addresses."""
    events = partner_events(spark, root, "ip", "unix_time", url_site("url").alias("site"), is_click("type").alias("click"))
    # requests of one second share their label
    seconds = events.groupBy("ip", "unix_time", "site").agg(F.count("*").alias("n"), F.count_if("click").alias("c"))
    labelled = label(seconds, seconds_to_micros("unix_time"), compact(blocklist_rows(spark, root), ["ip"]))
    day = F.when(F.col("unix_time").between(-LAST_SECOND, LAST_SECOND), floor_to("unix_time", DAY))
    bots = F.col("is_bot").cast("bigint")
    return (labelled.withColumn("day", day).where(F.col("day") >= -LAST_SECOND).groupBy("site", "day")
            .agg(F.sum("n").alias("requests"), F.sum("c").alias("clicks"),
                 F.sum(F.col("n") * bots).alias("bot_requests"), F.sum(F.col("c") * bots).alias("bot_clicks"))
            .withColumn("day", F.timestamp_seconds("day")))


def partner_category_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Partner traffic per address and window, profiled by the category in the url's path."""
    events = partner_events(spark, root, "ip", "unix_time", "type", url_category("url").alias("category_id"))
    profiles = event_time_profiles(with_counters(events, action="type"))
    return profiles.withColumn("is_bot", is_bot("clicks", "views", F.size("categories")))
