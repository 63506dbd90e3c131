"""Request-rate, transition and trailing-history jobs over the landed ad events.

* request rate: for every whole second w, the events of an address in [w, w + 10);
* transitions: consecutive events of an address (ordered by time, then event
  id) at most 600 s apart, as moves from one category to the next;
* history: for each second an address is active, its profile over the
  preceding 10 minutes, as a keyed history state would hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT
from botsieve.functions.rules import is_bot
from botsieve.functions.timebuckets import floor_to
from botsieve.operators.intervals import gap_runs
from botsieve.operators.reports import top_k
from botsieve.operators.sequences import trailing_counts, with_recent_previous
from botsieve.operators.windows import by_stretch, sliding_totals, within_timestamps
from botsieve.sources.tables import event_partitions, events

HOUR = 3600
TOP_TRANSITIONS = 20

CLEAN_EVENTS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) event_id, unix_time, category_id, ip, typeID,
              CAST(typeID = 'click' AS BIGINT) AS clicks, 1 - CAST(typeID = 'click' AS BIGINT) AS views
       FROM ad_events
       WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL)"""

RATE_WINDOWS_SQL = CLEAN_EVENTS_SQL + """,
per_second AS (SELECT ip, unix_time AS t, COUNT(*) AS n FROM ev GROUP BY ip, unix_time),
rate AS (SELECT ip, t - k AS w, SUM(n)::BIGINT AS requests FROM per_second, range(10) r(k) GROUP BY 1, 2)"""

RULE_REQUEST_RATE_SQL = "WITH" + RATE_WINDOWS_SQL + """
SELECT ip, make_timestamptz(1000000 * w) AS window_start, make_timestamptz(1000000 * (w + 10)) AS window_end, requests
FROM rate WHERE requests > 20"""

PEAK_RATE_PER_IP_SQL = "WITH" + RATE_WINDOWS_SQL + """,
peak AS (SELECT ip, MAX(requests) AS peak_requests FROM rate GROUP BY ip)
SELECT peak.ip, peak.peak_requests, make_timestamptz(1000000 * MIN(rate.w)) AS peak_window_start
FROM peak JOIN rate ON rate.ip = peak.ip AND rate.requests = peak.peak_requests
GROUP BY peak.ip, peak.peak_requests"""

DETECT_BOTS_REQUEST_RATE_SQL = "WITH" + RATE_WINDOWS_SQL + """,
hot AS (SELECT ip, w + 10 AS e FROM rate WHERE requests > 20),
marked AS (SELECT ip, e, CASE WHEN e - LAG(e) OVER (PARTITION BY ip ORDER BY e) < 600 THEN 0 ELSE 1 END AS brk FROM hot),
runs AS (SELECT ip, e, SUM(brk) OVER (PARTITION BY ip ORDER BY e) AS g FROM marked)
SELECT ip, make_timestamptz(1000000 * MIN(e)) AS listed_at, make_timestamptz(1000000 * (MAX(e) + 600)) AS released_at,
       COUNT(*) AS n_windows
FROM runs GROUP BY ip, g"""

TRANSITION_PAIRS_SQL = CLEAN_EVENTS_SQL + """,
ordered AS (SELECT ip, unix_time, category_id,
                   LAG(unix_time) OVER (PARTITION BY ip ORDER BY unix_time, event_id) AS prev_t,
                   LAG(category_id) OVER (PARTITION BY ip ORDER BY unix_time, event_id) AS prev_c
            FROM ev),
pairs AS (SELECT ip, unix_time, prev_c AS from_category, category_id AS to_category
          FROM ordered WHERE prev_t IS NOT NULL AND unix_time - prev_t <= 600)"""

TRANSITIONS_SQL = "WITH" + TRANSITION_PAIRS_SQL + """
SELECT ip, make_timestamptz(1000000 * ((unix_time - ((unix_time % 60) + 60) % 60) - 60 * k)) AS window_start,
       from_category, to_category, COUNT(*) AS n
FROM pairs, range(10) r(k) GROUP BY 1, 2, 3, 4"""

TOP_TRANSITIONS_SQL = "WITH" + TRANSITION_PAIRS_SQL + """,
counted AS (SELECT from_category, to_category, COUNT(*) AS n FROM pairs GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY n DESC, from_category, to_category)::INTEGER AS rank, from_category, to_category, n
FROM counted ORDER BY rank LIMIT 20"""

STATE_HISTORY_SQL = "WITH" + CLEAN_EVENTS_SQL + """,
secs AS (SELECT DISTINCT ip, unix_time AS s FROM ev),
hist AS (SELECT secs.ip, secs.s, SUM(ev.clicks)::BIGINT AS clicks, SUM(ev.views)::BIGINT AS views,
                COUNT(DISTINCT ev.category_id) AS n_categories
         FROM secs JOIN ev ON ev.ip = secs.ip AND ev.unix_time BETWEEN secs.s - 600 AND secs.s
         GROUP BY secs.ip, secs.s)
SELECT ip, s AS unix_time, clicks, views, n_categories,
       (clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR n_categories > 5) AS is_bot
FROM hist"""


def _active_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Per ip and second with events (pane_start): their number. Events at times that no
    timestamp can hold lie in no window."""
    second = F.when(within_timestamps("unix_time"), F.col("unix_time"))
    return (events(spark, root, "ip", near={"pane_start": second})
            .groupBy("ip", "pane_start").agg(F.count(F.lit(1)).alias("requests")))


def _hot_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per ip and window [w, w + 10) over whole seconds, where it has more than 20 events: their number."""
    return sliding_totals(_active_seconds(spark, root), DEFAULT.rate_seconds, 1, ("ip",), ("requests",),
                          above=DEFAULT.rate_limit,
                          partitions=event_partitions(spark, root)).withColumnRenamed("window_start", "w")


def rule_request_rate(spark: SparkSession, root: str) -> DataFrame:
    """(ip, 10-second window sliding by one second) with more than 20 requests."""
    return (_hot_windows(spark, root)
            .select("ip", F.timestamp_seconds("w").alias("window_start"),
                    F.timestamp_seconds(F.col("w") + F.lit(DEFAULT.rate_seconds)).alias("window_end"),
                    "requests"))


def peak_rate_per_ip(spark: SparkSession, root: str) -> DataFrame:
    """Each address's largest 10-second request count and the first window reaching it.

    A largest count is also reached by a window that starts with an event. The first window to
    reach it ends with the last event counted: if it held an earlier one too, it would count more.
    """
    size = DEFAULT.rate_seconds
    ahead = Window.partitionBy("ip", "_stretch").orderBy("pane_start").rangeBetween(0, size - 1)
    counts = by_stretch(_active_seconds(spark, root), size, 1, ("ip",), event_partitions(spark, root)).select(
        "ip", F.sum("requests").over(ahead).alias("requests"), (size - 1 - F.max("pane_start").over(ahead)).alias("neg_w"))
    best = counts.groupBy("ip").agg(F.max(F.struct("requests", "neg_w")).alias("best"))
    return best.select("ip", F.col("best.requests").alias("peak_requests"),
                       F.timestamp_seconds(-F.col("best.neg_w")).alias("peak_window_start"))


def detect_bots_request_rate(spark: SparkSession, root: str) -> DataFrame:
    """Listings by the request-rate rule: an address is listed from the end of its
    first hot 10-second window and released 600 s after the end of its last,
    hot windows less than 600 s apart sharing one listing."""
    hot_ends = _hot_windows(spark, root).select("ip", (F.col("w") + F.lit(DEFAULT.rate_seconds)).alias("e"))
    runs = gap_runs(hot_ends, ["ip"], "e", DEFAULT.ttl_seconds, bucket=HOUR, strict=True,
                    extra=[F.count(F.lit(1)).alias("n_windows")])
    return runs.select("ip", F.timestamp_seconds("run_start").alias("listed_at"),
                       F.timestamp_seconds(F.col("run_end") + F.lit(DEFAULT.ttl_seconds)).alias("released_at"),
                       "n_windows")


def transition_pairs(ev: DataFrame, max_gap: int = DEFAULT.window_seconds) -> DataFrame:
    """Consecutive events of each address at most ``max_gap`` seconds apart:
    ip, unix_time (of the later event), from_category, to_category.

    Times are whole seconds, so the order (unix_time, event_id) splits in two:
    moves inside one second come from a lag over (ip, second) ordered by event
    id; moves between seconds link the last event of the previous active
    second to the first of the next, found on one summary row per (ip,
    second). Neither step holds more than one address's events of one second,
    or one address's active seconds of an hour, in a task.
    """
    in_second = Window.partitionBy("ip", "unix_time").orderBy("event_id")
    ordered = ev.select("ip", "unix_time", "event_id", "category_id",
                        F.lag("category_id").over(in_second).alias("_prev_c"))
    inner = (ordered.where(F.col("_prev_c").isNotNull())
             .select("ip", "unix_time", F.col("_prev_c").alias("from_category"),
                     F.col("category_id").alias("to_category")))
    seconds = (ev.groupBy("ip", "unix_time")
               .agg(F.min_by("category_id", "event_id").alias("first_c"),
                    F.max_by("category_id", "event_id").alias("last_c")))
    linked = with_recent_previous(seconds, "ip", "unix_time", "unix_time", ["last_c"], max_gap, bucket=HOUR)
    across = (linked.where(F.col("prev_unix_time").isNotNull())
              .select("ip", "unix_time", F.col("prev_last_c").alias("from_category"),
                      F.col("first_c").alias("to_category")))
    return inner.unionByName(across)


def transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per ip, 10-minute window (by the later event) and category pair: transition count."""
    pairs = transition_pairs(events(spark, root, "ip", "category_id", near={"unix_time": F.col("unix_time")}))
    size, slide = DEFAULT.window_seconds, DEFAULT.slide_seconds
    panes = (pairs.where(within_timestamps("unix_time"))
             .groupBy("ip", floor_to("unix_time", slide).alias("pane_start"), "from_category", "to_category")
             .agg(F.count(F.lit(1)).alias("n")))
    counted = sliding_totals(panes, size, slide, ("ip", "from_category", "to_category"), ("n",),
                             partitions=event_partitions(spark, root))
    return counted.select("ip", F.timestamp_seconds("window_start").alias("window_start"), "from_category",
                          "to_category", "n")


def top_transitions(spark: SparkSession, root: str, k: int = TOP_TRANSITIONS) -> DataFrame:
    """The ``k`` most frequent category-to-category moves across all addresses."""
    pairs = transition_pairs(events(spark, root, "ip", "unix_time", "category_id"))
    counted = pairs.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counted, [F.col("n").desc(), F.col("from_category").asc(), F.col("to_category").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "from_category", "to_category", "n")


def state_history(spark: SparkSession, root: str) -> DataFrame:
    """For each (ip, active second s): the profile over [s - 600, s] and its verdict."""
    hist = trailing_counts(events(spark, root), "ip", "unix_time", "category_id", ["clicks", "views"],
                           DEFAULT.window_seconds, HOUR)
    return hist.select("ip", "unix_time", "clicks", "views", F.col("n_members").alias("n_categories")).withColumn(
        "is_bot", is_bot("clicks", "views", "n_categories", DEFAULT))
