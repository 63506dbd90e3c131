"""Blocklist listings derived from the detection log, and reads of stored lists.

Two write policies exist for a detection at time d of an address:

* refresh (upsert): the address is listed for [d, d + ttl) and every later
  detection restarts the ttl, so a listing is a run of detections at most ttl
  apart, from the first detection to the last plus ttl;
* insert-if-absent: a detection starts a listing [d, d + ttl) only when no
  listing of the address is live at d.

Listings are intervals [listed_at, expires_at); a null expires_at never ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.timebuckets import step_number
from botsieve.operators.intervals import gap_runs, merge_intervals

US = 1_000_000
HOUR_US = 3600 * US


def detection_points(detections: DataFrame) -> DataFrame:
    """Distinct (ip, detection time in microseconds) with the detections at that time.

    Pre-aggregating to distinct times bounds each address's rows by the
    resolution of detection times rather than by how often it was detected.
    """
    return (detections.groupBy("ip", F.unix_micros("detected_at").alias("t"))
            .agg(F.count(F.lit(1)).alias("n")))


def refresh_listings(detections: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Listings under the upsert policy: ip, listed_at, expires_at, n_detections."""
    ttl = config.ttl_seconds * US
    runs = gap_runs(detection_points(detections), ["ip"], "t", ttl,
                    extra=[F.sum("n").alias("n_detections")])
    return runs.select("ip", F.timestamp_micros("run_start").alias("listed_at"),
                       F.timestamp_micros(F.col("run_end") + F.lit(ttl)).alias("expires_at"),
                       F.col("n_detections").cast("bigint").alias("n_detections"))


def releases(detections: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """When each run of detections ends: ip, released_at (last + ttl), last_detected_at."""
    ttl = config.ttl_seconds * US
    runs = gap_runs(detection_points(detections), ["ip"], "t", ttl)
    return runs.select("ip", F.timestamp_micros(F.col("run_end") + F.lit(ttl)).alias("released_at"),
                       F.timestamp_micros("run_end").alias("last_detected_at"))


def _free_from(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the jump maps of each address, hour by hour: when the last listing before each hour ends."""
    current, until = object(), None
    for batch in batches:
        out = []
        for ip, enter, leave in zip(*(batch.column(name).to_pylist() for name in ("ip", "enter", "leave"))):
            if ip != current:
                current, until = ip, None
            out.append(until)
            k = 0 if until is None else bisect_left(enter, until)
            if k < len(enter):
                until = leave[k]
        yield pa.RecordBatch.from_arrays([batch.column("ip"), batch.column("hour"), pa.array(out, pa.int64())], ["ip", "hour", "free"])


def if_absent_listings(detections: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Listings under the insert-if-absent policy: ip, listed_at, expires_at.

    Each listing depends on the one before it, but only on when that one ends. So every
    (address, hour) first gets a jump map: for each detection that could start the hour's
    first listing, when the hour's last one would end. The maps are chained in time order, a
    few numbers an hour, and each hour then derives its own listings. No row or task holds
    more of an address's detections than those of one hour. The time to live must not
    exceed an hour.
    """
    ttl = config.ttl_seconds * US
    if ttl > HOUR_US:
        raise ValueError("the time to live must not exceed an hour")
    hours = (detection_points(detections).groupBy("ip", step_number("t", HOUR_US).alias("hour"))
             .agg(F.sort_array(F.collect_list("t")).alias("times")))

    def last_end(first: Column) -> Column:
        return F.aggregate("times", first, lambda until, t: F.when(t >= until, t + F.lit(ttl)).otherwise(until))

    # an earlier listing ends at most one time to live into the hour
    early = F.size(F.filter("times", lambda t: t < F.col("hour") * HOUR_US + ttl))
    maps = hours.select("ip", "hour", "times", F.slice("times", 1, early + 1).alias("enter"))
    maps = maps.select("ip", "hour", "enter", F.transform("enter", last_end).alias("leave"))
    free = (maps.repartition("ip").sortWithinPartitions("ip", "hour")
            .mapInArrow(_free_from, "ip string, hour bigint, free bigint"))

    def step(acc: Column, t: Column) -> Column:
        return F.when(acc["until"].isNull() | (t >= acc["until"]),
                      F.struct((t + F.lit(ttl)).alias("until"), F.array_append(acc["starts"], t).alias("starts"))).otherwise(acc)

    start = F.struct(F.col("free").alias("until"), F.array().cast("array<bigint>").alias("starts"))
    return (hours.join(free, ["ip", "hour"]).select("ip", F.explode(F.aggregate("times", start, step)["starts"]).alias("s"))
            .select("ip", F.timestamp_micros("s").alias("listed_at"), F.timestamp_micros(F.col("s") + F.lit(ttl)).alias("expires_at")))


def live_at(rows: DataFrame, as_of: Column) -> Column:
    """Predicate: the stored row covers the instant ``as_of``."""
    return ((F.col("listed_at") <= as_of)
            & (F.col("expires_at").isNull() | (as_of < F.col("expires_at"))))


def compact(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rewrite rows as maximal disjoint listings per key (overlapping and touching merge)."""
    us = rows.select(*keys, F.unix_micros("listed_at").alias("s"), F.unix_micros("expires_at").alias("e"))
    merged = merge_intervals(us, keys, "s", "e")
    return merged.select(*keys, F.timestamp_micros("s").alias("listed_at"),
                         F.timestamp_micros("e").alias("expires_at"))


def listing_durations(rows: DataFrame, period_start: Column, period_end: Column) -> DataFrame:
    """Seconds each (list_name, ip) was listed within [period_start, period_end)."""
    ps, pe = F.unix_micros(period_start), F.unix_micros(period_end)
    clipped = (rows
               .select("list_name", "ip",
                       F.greatest(F.unix_micros("listed_at"), ps).alias("s"),
                       F.least(F.coalesce(F.unix_micros("expires_at"), pe), pe).alias("e"))
               .where(F.col("e") > F.col("s")))
    counted = clipped.groupBy("list_name", "ip").agg(F.count(F.lit(1)).alias("n_rows"))
    merged = merge_intervals(clipped, ["list_name", "ip"], "s", "e")
    length = merged.groupBy("list_name", "ip").agg(F.sum(F.col("e") - F.col("s")).alias("us"))
    return (length.join(counted, ["list_name", "ip"])
            .select("list_name", "ip", (F.col("us") / F.lit(1e6)).alias("listed_seconds"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))
