"""Blocklist jobs: listings from the detection log, reads of the stored lists,
and events placed inside listings.

Jobs that look at one instant or period take it as a parameter; the defaults
(``AS_OF``, ``PERIOD_START``, ``PERIOD_END``) fall inside the landed event span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT
from botsieve.functions.timebuckets import floor_to, utc_instant
from botsieve.operators import blocklist as bl
from botsieve.operators.labels import covered_by_listing, seconds_to_micros
from botsieve.operators.marks import label_by_marks
from botsieve.operators.windows import within_timestamps
from botsieve.sources.tables import blocklist_rows, detections, events

AS_OF = "2024-03-05 00:00:00"
PERIOD_START = "2024-03-04 00:00:00"
PERIOD_END = "2024-03-06 00:00:00"


def _ts(value: str):
    return utc_instant(value)


# Detections once per id, as microseconds.
DETECTIONS_SQL = """
det AS (SELECT DISTINCT ON (detection_id) detection_id, ip, epoch_us(detected_at) AS t FROM ip_detections),
pts AS (SELECT ip, t, COUNT(*) AS n FROM det GROUP BY ip, t),
runs AS (
    SELECT ip, t, n, SUM(brk) OVER (PARTITION BY ip ORDER BY t) AS run
    FROM (SELECT ip, t, n, CASE WHEN t - LAG(t) OVER (PARTITION BY ip ORDER BY t) <= 600000000 THEN 0 ELSE 1 END AS brk
          FROM pts))"""

DEDUPE_DETECTIONS_SQL = """
SELECT DISTINCT ON (detection_id) detection_id, batch_id, ip, detected_at, rule FROM ip_detections"""

SINK_BLOCKLIST_REFRESH_SQL = "WITH" + DETECTIONS_SQL + """
SELECT ip, make_timestamptz(MIN(t)) AS listed_at, make_timestamptz(MAX(t) + 600000000) AS expires_at,
       SUM(n)::BIGINT AS n_detections
FROM runs GROUP BY ip, run"""

WHITELIST_AFTER_QUIET_SQL = "WITH" + DETECTIONS_SQL + """
SELECT ip, make_timestamptz(MAX(t) + 600000000) AS released_at, make_timestamptz(MAX(t)) AS last_detected_at
FROM runs GROUP BY ip, run"""

# Insert-if-absent: a recursive walk from each listing start to the next free detection.
SINK_BLOCKLIST_IF_ABSENT_SQL = """
WITH RECURSIVE
det AS (SELECT DISTINCT ip, epoch_us(detected_at) AS t FROM (
        SELECT DISTINCT ON (detection_id) ip, detected_at FROM ip_detections)),
firsts AS (SELECT ip, MIN(t) AS s FROM det GROUP BY ip),
chain(ip, s) AS (
    SELECT ip, s FROM firsts
    UNION ALL
    SELECT c.ip, (SELECT MIN(d.t) FROM det d WHERE d.ip = c.ip AND d.t >= c.s + 600000000)
    FROM chain c WHERE c.s IS NOT NULL)
SELECT ip, make_timestamptz(s) AS listed_at, make_timestamptz(s + 600000000) AS expires_at
FROM chain WHERE s IS NOT NULL"""

# Distinct stored rows that cover at least one instant.
BLOCKLIST_ROWS_SQL = """
rows AS (SELECT DISTINCT ip, list_name, listed_at, expires_at FROM ip_blocklist
         WHERE expires_at IS NULL OR expires_at > listed_at)"""

BLOCKLIST_EXPIRY_SQL = "WITH" + BLOCKLIST_ROWS_SQL + """
SELECT ip, list_name, listed_at, expires_at FROM rows
WHERE listed_at <= TIMESTAMPTZ '""" + AS_OF + """+00' AND (expires_at IS NULL OR TIMESTAMPTZ '""" + AS_OF + """+00' < expires_at)"""

SCAN_BLOCKLIST_SQL = "WITH" + BLOCKLIST_ROWS_SQL + """
SELECT DISTINCT list_name, ip FROM rows
WHERE listed_at <= TIMESTAMPTZ '""" + AS_OF + """+00' AND (expires_at IS NULL OR TIMESTAMPTZ '""" + AS_OF + """+00' < expires_at)"""

RECONCILE_BLOCKLISTS_SQL = "WITH" + BLOCKLIST_ROWS_SQL + """,
live AS (SELECT DISTINCT list_name, ip FROM rows
         WHERE list_name IN ('structured', 'dstream') AND listed_at <= TIMESTAMPTZ '""" + AS_OF + """+00'
           AND (expires_at IS NULL OR TIMESTAMPTZ '""" + AS_OF + """+00' < expires_at))
SELECT ip, MIN(list_name) AS listed_in FROM live GROUP BY ip HAVING COUNT(*) = 1"""

# Interval union per key: a row opens a group when it starts after every earlier row ended.
COMPACTION_SQL = "WITH" + BLOCKLIST_ROWS_SQL + """,
us AS (SELECT list_name, ip, epoch_us(listed_at) AS s, COALESCE(epoch_us(expires_at), 9223372036854775807) AS e FROM rows),
marked AS (SELECT *, CASE WHEN s <= MAX(e) OVER (PARTITION BY list_name, ip ORDER BY s, e
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          THEN 0 ELSE 1 END AS brk FROM us),
grp AS (SELECT *, SUM(brk) OVER (PARTITION BY list_name, ip ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM marked)
SELECT list_name, ip, make_timestamptz(MIN(s)) AS listed_at,
       CASE WHEN MAX(e) = 9223372036854775807 THEN NULL ELSE make_timestamptz(MAX(e)) END AS expires_at
FROM grp GROUP BY list_name, ip, g"""

LISTING_DURATIONS_SQL = "WITH" + BLOCKLIST_ROWS_SQL + """,
clipped AS (
    SELECT list_name, ip,
           greatest(epoch_us(listed_at), epoch_us(TIMESTAMPTZ '""" + PERIOD_START + """+00')) AS s,
           least(COALESCE(epoch_us(expires_at), epoch_us(TIMESTAMPTZ '""" + PERIOD_END + """+00')),
                 epoch_us(TIMESTAMPTZ '""" + PERIOD_END + """+00')) AS e
    FROM rows),
kept AS (SELECT * FROM clipped WHERE e > s),
marked AS (SELECT *, CASE WHEN s <= MAX(e) OVER (PARTITION BY list_name, ip ORDER BY s, e
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          THEN 0 ELSE 1 END AS brk FROM kept),
grp AS (SELECT *, SUM(brk) OVER (PARTITION BY list_name, ip ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM marked),
merged AS (SELECT list_name, ip, MAX(e) - MIN(s) AS len, COUNT(*) AS n FROM grp GROUP BY list_name, ip, g)
SELECT list_name, ip, SUM(len) / 1e6 AS listed_seconds, SUM(n)::BIGINT AS n_rows FROM merged GROUP BY list_name, ip"""

MERGE_DETECTIONS_INTO_BLOCKLIST_SQL = """
WITH det AS (SELECT DISTINCT ON (detection_id) ip, epoch_us(detected_at) AS t FROM ip_detections),
us AS (
    SELECT ip, epoch_us(listed_at) AS s, COALESCE(epoch_us(expires_at), 9223372036854775807) AS e
    FROM ip_blocklist WHERE list_name = 'structured' AND (expires_at IS NULL OR expires_at > listed_at)
    UNION ALL SELECT ip, t, t + 600000000 FROM det),
marked AS (SELECT *, CASE WHEN s <= MAX(e) OVER (PARTITION BY ip ORDER BY s, e
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          THEN 0 ELSE 1 END AS brk FROM us),
grp AS (SELECT *, SUM(brk) OVER (PARTITION BY ip ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM marked)
SELECT ip, make_timestamptz(MIN(s)) AS listed_at,
       CASE WHEN MAX(e) = 9223372036854775807 THEN NULL ELSE make_timestamptz(MAX(e)) END AS expires_at
FROM grp GROUP BY ip, g"""

CLEAN_EVENTS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) event_id, unix_time, category_id, ip, typeID,
              CAST(typeID = 'click' AS BIGINT) AS clicks
       FROM ad_events
       WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL)"""

LABEL_EVENTS_SQL = "WITH" + CLEAN_EVENTS_SQL + """,
det AS (SELECT DISTINCT ON (detection_id) ip, epoch_us(detected_at) AS t FROM ip_detections)
SELECT event_id, ip, unix_time, typeID,
       EXISTS (SELECT 1 FROM det WHERE det.ip = ev.ip AND det.t > ev.unix_time * 1000000 - 600000000
                                   AND det.t <= ev.unix_time * 1000000) AS is_bot
FROM ev"""

BOT_TRAFFIC_SHARE_HOURLY_SQL = "WITH" + CLEAN_EVENTS_SQL + """,
det AS (SELECT DISTINCT ON (detection_id) ip, epoch_us(detected_at) AS t FROM ip_detections),
lab AS (SELECT unix_time,
               EXISTS (SELECT 1 FROM det WHERE det.ip = ev.ip AND det.t > ev.unix_time * 1000000 - 600000000
                                           AND det.t <= ev.unix_time * 1000000) AS is_bot FROM ev)
SELECT make_timestamptz(1000000 * (unix_time - ((unix_time % 3600) + 3600) % 3600)) AS hour, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE is_bot) AS bot_requests,
       (COUNT(*) FILTER (WHERE is_bot)) / COUNT(*) AS bot_share
FROM lab GROUP BY 1"""

BLOCKED_TRAFFIC_LEAKAGE_SQL = "WITH" + CLEAN_EVENTS_SQL + "," + BLOCKLIST_ROWS_SQL + """,
hit AS (SELECT DISTINCT r.list_name, ev.event_id, ev.ip, ev.clicks FROM ev JOIN rows r
        ON r.ip = ev.ip AND epoch_us(r.listed_at) <= ev.unix_time * 1000000
           AND (r.expires_at IS NULL OR ev.unix_time * 1000000 < epoch_us(r.expires_at)))
SELECT list_name, ip, COUNT(*) AS blocked_events, SUM(clicks)::BIGINT AS blocked_clicks
FROM hit GROUP BY list_name, ip"""


def dedupe_detections(spark: SparkSession, root: str) -> DataFrame:
    """The detection log without the copies replayed micro-batches wrote."""
    return detections(spark, root)


def sink_blocklist_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Listings under the upsert policy: every detection restarts the 600 s TTL."""
    return bl.refresh_listings(detections(spark, root), DEFAULT)


def sink_blocklist_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Listings under the insert-if-absent policy: a fixed 600 s TTL per listing."""
    return bl.if_absent_listings(detections(spark, root), DEFAULT)


def whitelist_after_quiet(spark: SparkSession, root: str) -> DataFrame:
    """The moment each address is released, 10 minutes after the last detection of a run."""
    return bl.releases(detections(spark, root), DEFAULT)


def blocklist_expiry(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Stored rows still live at ``as_of``."""
    rows = blocklist_rows(spark, root)
    return rows.where(bl.live_at(rows, _ts(as_of))).select("ip", "list_name", "listed_at", "expires_at")


def scan_blocklist(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Which addresses each list holds at ``as_of``."""
    rows = blocklist_rows(spark, root)
    return rows.where(bl.live_at(rows, _ts(as_of))).select("list_name", "ip").distinct()


def reconcile_blocklists(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Addresses live at ``as_of`` in exactly one of the two lists."""
    rows = blocklist_rows(spark, root).where(F.col("list_name").isin("structured", "dstream"))
    live = rows.where(bl.live_at(rows, _ts(as_of))).select("list_name", "ip").distinct()
    return (live.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.min("list_name").alias("listed_in"))
            .where(F.col("n") == 1).select("ip", "listed_in"))


def blocklist_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Each list's rows for an address rewritten as disjoint listings."""
    return bl.compact(blocklist_rows(spark, root), ["list_name", "ip"]).select(
        "list_name", "ip", "listed_at", "expires_at")


def listing_durations(spark: SparkSession, root: str, period_start: str = PERIOD_START,
                      period_end: str = PERIOD_END) -> DataFrame:
    """Seconds each address was listed on each list within the period."""
    return bl.listing_durations(blocklist_rows(spark, root), _ts(period_start), _ts(period_end))


def merge_detections_into_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """The refreshing list after upserting the detection log into it."""
    stored = blocklist_rows(spark, root, "structured").select("ip", "listed_at", "expires_at")
    detected = detections(spark, root).select(
        "ip", F.col("detected_at").alias("listed_at"),
        (F.col("detected_at") + F.make_interval(secs=F.lit(DEFAULT.ttl_seconds))).alias("expires_at"))
    return bl.compact(stored.unionByName(detected), ["ip"])


def label_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event with is_bot: its address was listed (refresh policy) at its time."""
    ev = events(spark, root, "ip", "unix_time", "typeID")
    return _detected_lately(ev, detections(spark, root))


def _detected_lately(ev: DataFrame, log: DataFrame) -> DataFrame:
    """Events with is_bot: whether the log has a detection of the address in the time to live before them."""
    marks = log.select("ip", F.unix_micros("detected_at").alias("t"))
    return label_by_marks(ev, seconds_to_micros("unix_time"), marks, "t", DEFAULT.ttl_seconds * 1_000_000,
                          DEFAULT.slide_seconds * 1_000_000)


def bot_traffic_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour: requests, those from listed addresses, and their share.
    Events at times that no timestamp can hold belong to no hour."""
    ev = events(spark, root, "ip", "unix_time").where(within_timestamps("unix_time"))
    labelled = _detected_lately(ev, detections(spark, root))
    hourly = (labelled.groupBy(floor_to("unix_time", 3600).alias("h"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count(F.when(F.col("is_bot"), F.lit(1))).alias("bot_requests")))
    return hourly.select(F.timestamp_seconds("h").alias("hour"), "requests", "bot_requests",
                         (F.col("bot_requests") / F.col("requests")).alias("bot_share"))


def blocked_traffic_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per list and address: events (and clicks) that arrived while the list held it."""
    ev = events(spark, root, "ip", "unix_time", "clicks")
    listings = bl.compact(blocklist_rows(spark, root), ["list_name", "ip"])
    hits = covered_by_listing(ev, seconds_to_micros("unix_time"), listings, ["list_name"])
    return (hits.groupBy("list_name", "ip")
            .agg(F.count(F.lit(1)).alias("blocked_events"), F.sum("clicks").alias("blocked_clicks")))
