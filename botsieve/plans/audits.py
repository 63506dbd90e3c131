"""Audits of the detection log: churn of the lists it makes, bots it missed, and how late it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.timebuckets import floor_to, step_number
from botsieve.operators.blocklist import if_absent_listings, refresh_listings
from botsieve.operators.detection import flagged
from botsieve.operators.intervals import merge_intervals
from botsieve.operators.marks import listed_steps
from botsieve.operators.windows import event_time_profiles
from botsieve.session import cut_lineage
from botsieve.sources.tables import detections, events

US = 1_000_000
HOUR = 3600
RULES = ("volume", "ratio", "categories", "rate")

BLOCKLIST_CHURN_SQL = """
WITH RECURSIVE
det AS (SELECT DISTINCT ip, epoch_us(detected_at) AS t FROM ip_detections),
marked AS (SELECT ip, t, CASE WHEN t - LAG(t) OVER (PARTITION BY ip ORDER BY t) <= 600000000 THEN 0 ELSE 1 END AS brk FROM det),
runs AS (SELECT ip, t, SUM(brk) OVER (PARTITION BY ip ORDER BY t) AS run FROM marked),
chain(ip, s) AS (
    SELECT ip, MIN(t) FROM det GROUP BY ip
    UNION ALL
    SELECT c.ip, (SELECT MIN(d.t) FROM det d WHERE d.ip = c.ip AND d.t >= c.s + 600000000) FROM chain c WHERE c.s IS NOT NULL),
listings AS (
    SELECT 'refresh' AS policy, MIN(t) AS s, MAX(t) + 600000000 AS e FROM runs GROUP BY ip, run
    UNION ALL SELECT 'if_absent', s, s + 600000000 FROM chain WHERE s IS NOT NULL),
ends AS (SELECT policy, s AS t, 1 AS listed FROM listings UNION ALL SELECT policy, e, 0 FROM listings)
SELECT make_timestamptz(t - t % 3600000000) AS hour, policy, SUM(listed)::BIGINT AS newly_listed,
       SUM(1 - listed)::BIGINT AS released
FROM ends GROUP BY 1, 2"""

# Cuts each address's time at every start and end, judges the pieces, and joins neighbours again.
MISSED_LISTINGS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, unix_time, category_id, ip, CAST(typeID = 'click' AS BIGINT) AS click FROM ad_events
            WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL),
due AS (SELECT ip, 60 * (unix_time // 60 - k) + 600 AS s FROM ev, range(10) r(k) GROUP BY ALL
        HAVING COUNT(*) > 1000 OR SUM(click) // greatest(COUNT(*) - SUM(click), 1) > 5 OR COUNT(DISTINCT category_id) > 5),
spans AS (SELECT ip, s * 1000000 AS s, true AS due FROM due
          UNION SELECT ip, epoch_us(detected_at), false FROM ip_detections),
cuts AS (SELECT ip, s AS t FROM spans UNION SELECT ip, s + 600000000 FROM spans),
pieces AS (SELECT ip, t AS s, LEAD(t) OVER (PARTITION BY ip ORDER BY t) AS e FROM cuts),
missed AS (SELECT p.ip, p.s, p.e FROM pieces p JOIN spans x ON x.ip = p.ip AND x.s <= p.s AND p.s < x.s + 600000000
           WHERE p.e IS NOT NULL GROUP BY ALL HAVING bool_and(x.due)),
marked AS (SELECT *, CASE WHEN s = LAG(e) OVER (PARTITION BY ip ORDER BY s) THEN 0 ELSE 1 END AS brk FROM missed),
grouped AS (SELECT *, SUM(brk) OVER (PARTITION BY ip ORDER BY s) AS g FROM marked),
whole AS (SELECT ip, MIN(s) AS s, MAX(e) AS e FROM grouped GROUP BY ip, g)
SELECT w.ip, make_timestamptz(w.s) AS missed_from, make_timestamptz(w.e) AS missed_until, COUNT(ev.ip) AS leaked_events
FROM whole w LEFT JOIN ev ON ev.ip = w.ip AND w.s <= ev.unix_time * 1000000 AND ev.unix_time * 1000000 < w.e
GROUP BY w.ip, w.s, w.e"""

# Replays every detection's window event by event.
DETECTION_LATENCY_SQL = """
WITH ev AS (SELECT DISTINCT event_id, unix_time, category_id, ip, CAST(typeID = 'click' AS BIGINT) AS click FROM ad_events
            WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL),
det AS (SELECT DISTINCT detection_id, ip, rule, epoch_us(detected_at) AS d,
               (epoch_us(detected_at) + 59999999) // 60000000 * 60 AS e FROM ip_detections),
near AS (SELECT det.*, ev.event_id, unix_time, click,
                ROW_NUMBER() OVER (PARTITION BY detection_id, category_id ORDER BY unix_time, event_id) = 1 AS fresh
         FROM det JOIN ev ON ev.ip = det.ip AND unix_time >= e - 600 AND unix_time < e AND unix_time * 1000000 <= d),
run AS (SELECT *, COUNT(*) OVER w AS n, SUM(click) OVER w AS clicks, COUNT(*) FILTER (WHERE fresh) OVER w AS categories
        FROM near WINDOW w AS (PARTITION BY detection_id ORDER BY unix_time, event_id ROWS UNBOUNDED PRECEDING)),
tip AS (SELECT detection_id, rule, d, MIN(unix_time) AS t FROM (
            SELECT *, n - COUNT(*) OVER (PARTITION BY detection_id ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND 10 PRECEDING)
                      AS lately FROM run)
        WHERE CASE rule WHEN 'volume' THEN n > 1000 WHEN 'ratio' THEN clicks // greatest(n - clicks, 1) > 5
                        WHEN 'categories' THEN categories > 5 WHEN 'rate' THEN lately > 20 END
        GROUP BY ALL),
late AS (SELECT rule, (d - t * 1000000) / 1e6 AS delay FROM tip)
SELECT r.rule, (SELECT COUNT(*) FROM det WHERE det.rule = r.rule) AS detections, COUNT(delay) AS traced,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95, MAX(delay) AS max_delay
FROM (VALUES ('volume'), ('ratio'), ('categories'), ('rate')) r(rule) LEFT JOIN late ON late.rule = r.rule
GROUP BY r.rule"""


def blocklist_churn(spark: SparkSession, root: str) -> DataFrame:
    """Addresses newly listed and released per hour, under each way of writing the list."""
    log = detections(spark, root)
    listings = (refresh_listings(log).select(F.lit("refresh").alias("policy"), "listed_at", "expires_at")
                .unionByName(if_absent_listings(log).select(F.lit("if_absent").alias("policy"), "listed_at", "expires_at")))

    def end(time: str, listed: int) -> Column:
        return F.struct(floor_to(F.unix_seconds(time), HOUR).alias("hour"), F.lit(listed).alias("listed"))

    ends = listings.select("policy", F.inline(F.array(end("listed_at", 1), end("expires_at", 0))))
    return (ends.groupBy("hour", "policy").agg(F.sum("listed").alias("newly_listed"), F.sum(1 - F.col("listed")).alias("released"))
            .withColumn("hour", F.timestamp_seconds("hour")))


def missed_spans(ev: DataFrame, log: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """When addresses were due on the list but not on it: ip, missed_from, missed_until, leaked_events.

    A flagged window makes its address due from its end on, for the time to live; a detection lists
    it for as long. Both are compared minute by minute. Inside a minute a listing only ever ends
    before the next one starts, so at most one gap is left, and touching gaps are joined.
    """
    ttl, minute = config.ttl_seconds, config.slide_seconds
    ends = flagged(event_time_profiles(ev, config), config).select("ip", F.unix_seconds("window_end").alias("e"))
    due = ends.select("ip", F.explode(F.sequence("e", F.col("e") + ttl - minute, F.lit(minute).cast("bigint"))).alias("m")).distinct()
    listed = listed_steps(log.select("ip", F.unix_micros("detected_at").alias("t")), "t", ttl * US, minute * US)
    start, until = F.col("m") * US, (F.col("m") + minute) * US
    gaps = (due.withColumn("step", step_number("m", minute)).join(listed, ["ip", "step"], "left")
            .select("ip", "step", F.greatest(start, F.col("prior") + ttl * US).alias("s"), F.least(until, F.col("inside")).alias("e"))
            .where("s < e"))
    seconds = ev.groupBy("ip", "unix_time").agg(F.count("*").alias("n")).withColumn("step", step_number("unix_time", minute))
    inside = F.col("unix_time").between(F.ceil(F.col("s") / US), F.ceil(F.col("e") / US) - 1)
    leaks = gaps.join(seconds, ["ip", "step"], "left").groupBy("ip", "s", "e").agg(
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias("leaked"))
    spans = merge_intervals(leaks, ["ip"], "s", "e", extra=[F.sum("leaked").alias("leaked_events")])
    return spans.select("ip", F.timestamp_micros("s").alias("missed_from"), F.timestamp_micros("e").alias("missed_until"),
                        "leaked_events")


def missed_listings(spark: SparkSession, root: str) -> DataFrame:
    """When the detection log failed to list addresses that their traffic gave away."""
    ev = cut_lineage(events(spark, root), "events")
    return missed_spans(ev, detections(spark, root))


def _tipping_times(ev: DataFrame, windows: DataFrame, config: DetectionConfig) -> DataFrame:
    """Per window (ip, window_end): the second in which its events first met each rule, or null.

    Seconds are summed up first, so a busy address gives a window at most one row a second. Clicks
    can outweigh views for a moment inside a second; ``lead`` (clicks before its first view) and
    ``best`` (the largest surplus of clicks afterwards) keep that moment.
    """
    limit = config.max_ratio + 1
    minute = F.lit(config.slide_seconds).cast("bigint")
    parts = windows.select("ip", "window_end", F.explode(F.sequence(
        F.col("window_end") - config.window_seconds, F.col("window_end") - minute, minute)).alias("minute"))
    wanted = parts.select("ip", "minute").distinct()
    near = cut_lineage(ev.withColumn("minute", floor_to("unix_time", config.slide_seconds)).join(wanted, ["ip", "minute"], "left_semi"),
                       "near-detections")

    so_far = Window.partitionBy("ip", "unix_time").orderBy("event_id").rowsBetween(Window.unboundedPreceding, 0)
    c, v = F.col("c"), F.col("v")
    seconds = (near.withColumn("c", F.sum("clicks").over(so_far)).withColumn("v", F.sum("views").over(so_far))
               .groupBy("ip", "unix_time", "minute")
               .agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
                    F.coalesce(F.max(F.when(v == 0, c)), F.lit(0)).alias("lead"),
                    F.max(F.when(v > 0, c - limit * v)).alias("best")))
    order = Window.partitionBy("ip", "window_end").orderBy("unix_time")
    n, before = F.col("clicks") + F.col("views"), order.rowsBetween(Window.unboundedPreceding, -1)
    run = seconds.join(parts, ["ip", "minute"]).select(
        "ip", "window_end", "unix_time", "lead", "best", F.sum(n).over(order).alias("requests"),
        F.sum(n).over(order.rangeBetween(1 - config.rate_seconds, 0)).alias("lately"),
        F.coalesce(F.sum("clicks").over(before), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("views").over(before), F.lit(0)).alias("views"))
    surplus = F.when(F.col("views") == 0, F.greatest(F.col("lead") - limit, F.col("best"))).otherwise(
        F.greatest("lead", "best") - limit * F.col("views"))
    met = {"volume": F.col("requests") > config.max_requests, "ratio": F.col("clicks") + surplus >= 0,
           "rate": F.col("lately") > config.rate_limit}
    tips = run.groupBy("ip", "window_end").agg(*[F.min(F.when(m, F.col("unix_time"))).alias(rule) for rule, m in met.items()])

    first = (near.groupBy("ip", "minute", "category_id").agg(F.min("unix_time").alias("t")).join(parts, ["ip", "minute"])
             .groupBy("ip", "window_end", "category_id").agg(F.min("t").alias("categories")))
    place = F.row_number().over(Window.partitionBy("ip", "window_end").orderBy("categories"))
    sixth = first.withColumn("place", place).where(F.col("place") == config.max_categories + 1)
    return tips.join(sixth.select("ip", "window_end", "categories"), ["ip", "window_end"], "left")


def ranked_delays(delays: DataFrame, key: str, delay: str, percents: dict[str, int]) -> DataFrame:
    """Per key: the number of delays (whole microseconds), the delay ranked ceil(p / 100 * n) for each
    percentage, and the largest, in seconds.

    Exact. Delays are counted by value, then ranked by second and inside each second.
    """
    counts = delays.groupBy(key, delay).agg(F.count("*").alias("n")).withColumn("second", step_number(delay, US))
    all_before = Window.partitionBy(key).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = counts.groupBy(key, "second").agg(F.sum("n").alias("in_second")).select(
        key, "second", F.coalesce(F.sum("in_second").over(all_before), F.lit(0)).alias("before"),
        F.sum("in_second").over(Window.partitionBy(key)).alias("total"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy(key, "second").orderBy(delay))
    ranked = counts.join(seconds, [key, "second"]).withColumn("rank", rank)
    return ranked.groupBy(key).agg(
        F.sum("n").alias("traced"),
        *[(F.min(F.when(100 * F.col("rank") >= p * F.col("total"), F.col(delay))) / US).alias(name) for name, p in percents.items()],
        (F.max(delay) / US).alias("max_delay"))


def detection_latency_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: how long after the event that met it the log got its detection."""
    minute = DEFAULT.slide_seconds
    late = F.unix_micros("detected_at")
    log = detections(spark, root).where(F.col("rule").isin(*RULES)).select(
        "ip", "rule", late.alias("d"), (step_number(late + (minute * US - 1), minute * US) * minute).alias("window_end"))
    tips = _tipping_times(events(spark, root), log.select("ip", "window_end").distinct(), DEFAULT)
    tip = F.coalesce(*[F.when(F.col("rule") == rule, F.col(rule)) for rule in RULES])
    delays = log.join(tips, ["ip", "window_end"]).select("rule", (F.col("d") - tip * US).alias("delay")).where("delay >= 0")
    rules = spark.createDataFrame([(rule,) for rule in RULES], "rule string")
    return (rules.join(log.groupBy("rule").agg(F.count("*").alias("detections")), "rule", "left")
            .join(ranked_delays(delays, "rule", "delay", {"p50": 50, "p95": 95}), "rule", "left")
            .select("rule", F.coalesce("detections", F.lit(0)).alias("detections"), F.coalesce("traced", F.lit(0)).alias("traced"),
                    "p50", "p95", "max_delay"))
