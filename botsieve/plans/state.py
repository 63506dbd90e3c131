"""Batch definitions of the streaming state jobs: eviction, late data and the console feed.

* ``state_timeout`` -- an address's keyed state lives from its first event
  until 10 minutes pass without another; each such lifetime is one row, so
  the state held at any moment is bounded by the addresses active in the
  last 10 minutes.
* ``watermark_late_data`` -- profiles of the events a 10-minute watermark
  accepts when the stream is read in arrival order, one minute of arrivals
  per micro-batch: the watermark of a batch is the latest event time seen in
  earlier batches minus the delay, and events older than it are dropped. Events
  dated after their own arrival don't move the watermark: their clocks are wrong.
* ``sink_console`` -- the flagged addresses of each arrival-time slide, as
  an operator console prints them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT
from botsieve.functions.timebuckets import floor_to
from botsieve.operators.detection import flagged
from botsieve.operators.intervals import interval_groups
from botsieve.operators.windows import arrival_time_profiles, event_time_profiles, within_timestamps
from botsieve.plans.ingest import _kafka_events_with_counters
from botsieve.sources.tables import PROFILE_COLUMNS, events

MINUTE_US = 60_000_000


def state_timeout(spark: SparkSession, root: str) -> DataFrame:
    """Lifetimes of each address's keyed state under a 10-minute idle timeout:
    ip, state_created (first event), last_event, state_evicted_at (last event
    + 600 s), events held over the lifetime.

    Any two seconds inside one aligned 600 s bucket are less than 600 s apart,
    so each (ip, bucket) collapses exactly to its first and last second before
    the runs are formed: the run scan sees at most one row per address and
    10 minutes, however busy the address. Events at times that no timestamp can
    hold start no state.
    """
    idle = DEFAULT.window_seconds
    ev = events(spark, root, "ip", "unix_time").where(within_timestamps("unix_time"))
    buckets = (ev.groupBy("ip", floor_to("unix_time", idle).alias("b"))
               .agg(F.min("unix_time").alias("first_t"), F.max("unix_time").alias("last_t"),
                    F.count(F.lit(1)).alias("n")))
    spans = buckets.withColumn("until", F.col("last_t") + F.lit(idle))
    grouped = interval_groups(spans, ["ip"], "first_t", "until", bucket=3600 * 6, touching=False)
    runs = (grouped.groupBy("ip", "group_start")
            .agg(F.min("first_t").alias("run_start"), F.max("last_t").alias("run_end"),
                 F.sum("n").alias("events")))
    return runs.select("ip", F.timestamp_seconds("run_start").alias("state_created"),
                       F.timestamp_seconds("run_end").alias("last_event"),
                       F.timestamp_seconds(F.col("run_end") + F.lit(idle)).alias("state_evicted_at"),
                       F.col("events").cast("bigint").alias("events"))


def watermark_accepted(ev: DataFrame, delay_seconds: int = 600, batch_us: int = MINUTE_US) -> DataFrame:
    """The events a watermark of ``delay_seconds`` accepts when ``ev`` arrives in
    micro-batches of ``batch_us`` of arrival time.

    Only one row per batch is ranked globally (the batch's latest event time),
    so the global order costs as many rows as there are batches, not events.
    """
    batches = ev.withColumn("_batch", floor_to(F.unix_micros("arrival_time"), batch_us))
    latest = batches.groupBy("_batch").agg(
        F.max(F.when(F.col("unix_time") <= F.unix_seconds("arrival_time"), F.col("unix_time"))).alias("_latest"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("_batch", (F.max("_latest").over(earlier) - F.lit(delay_seconds)).alias("_watermark"))
    joined = batches.join(marks, "_batch")
    accepted = F.col("_watermark").isNull() | (F.col("unix_time") >= F.col("_watermark"))
    return joined.where(accepted).drop("_batch", "_watermark")


def watermark_late_data(spark: SparkSession, root: str) -> DataFrame:
    """Event-time window profiles of the events a 10-minute watermark accepts."""
    ev = events(spark, root, *PROFILE_COLUMNS, "arrival_time")
    return event_time_profiles(watermark_accepted(ev, DEFAULT.window_seconds))


def sink_console(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-time slide (window end), the flagged addresses of the topic."""
    flagged_windows = flagged(arrival_time_profiles(_kafka_events_with_counters(spark, root)))
    return flagged_windows.select(F.col("window_end").alias("slide_end"), "ip").distinct()
