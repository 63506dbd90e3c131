"""Placing events inside listings: an interval join keyed by address and hour.

Listings of one address are disjoint after compaction, so each event matches
at most one listing per list and a left join keeps the event count.

Short listings (up to ``LONG_HOURS`` hours) join on (ip, hour of event time):
a listing is copied into every hour it covers, which spreads a busy address
over its hours. Long and open-ended listings -- few per address, since they
are disjoint -- join on the address alone with a range condition, so no
listing is ever copied more than ``LONG_HOURS`` times whatever its length.
Adaptive execution splits any remaining oversized partition of the event side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.timebuckets import floor_to

HOUR_US = 3_600_000_000
LONG_HOURS = 24 * 7
FARTHEST_US = 9_000_000_000_000_000_000     # beyond any timestamp, and far enough from overflow


def seconds_to_micros(seconds: Column | str) -> Column:
    """Epoch seconds as microseconds; numbers too large to convert become the farthest time of their sign."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    limit = F.lit(FARTHEST_US // 1_000_000).cast("bigint")
    return F.when(seconds.isNotNull(), F.greatest(-limit, F.least(limit, seconds))) * F.lit(1_000_000).cast("bigint")


def _spans(listings: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split listings, as microsecond [s, e), into hour-copied short ones and long ones."""
    spans = listings.select(F.col("ip").alias("_lip"), *keys, F.unix_micros("listed_at").alias("s"),
                            F.unix_micros("expires_at").alias("e"))
    first = floor_to("s", HOUR_US)
    last = floor_to(F.col("e") - F.lit(1), HOUR_US)
    is_short = F.col("e").isNotNull() & ((last - first) <= F.lit(LONG_HOURS * HOUR_US))
    short = (spans.where(is_short)
             .select("*", F.explode(F.sequence(first, last, F.lit(HOUR_US).cast("bigint"))).alias("_lhour")))
    return short, spans.where(~is_short)


def _within(ev: DataFrame, spans: DataFrame) -> Column:
    return (ev["_t"] >= spans["s"]) & (spans["e"].isNull() | (ev["_t"] < spans["e"]))


def covered_by_listing(events: DataFrame, event_us: Column, listings: DataFrame,
                       listing_keys: list[str] | None = None) -> DataFrame:
    """(event, listing) pairs where a listing of the event's ip covers its time.

    ``listings`` has ip, listed_at, expires_at (disjoint per ip and listing key)
    and optional ``listing_keys`` such as list_name. Returns the events' columns
    plus the listing keys, one row per covering listing.
    """
    listing_keys = listing_keys or []
    ev = events.withColumn("_t", event_us).withColumn("_hour", floor_to("_t", HOUR_US))
    short, long_ = _spans(listings, listing_keys)
    by_hour = ev.join(short, (ev["ip"] == short["_lip"]) & (ev["_hour"] == short["_lhour"]) & _within(ev, short))
    long_ = long_.select(F.col("_lip").alias("_long_ip"), *listing_keys, F.col("s").alias("_long_s"),
                         F.col("e").alias("_long_e"))
    by_ip = ev.join(long_, (F.col("ip") == F.col("_long_ip")) & (F.col("_t") >= F.col("_long_s"))
                    & (F.col("_long_e").isNull() | (F.col("_t") < F.col("_long_e"))))
    cols = list(events.columns) + listing_keys
    return by_hour.select(*cols).unionByName(by_ip.select(*cols))


def label(events: DataFrame, event_us: Column, listings: DataFrame) -> DataFrame:
    """Every event with ``is_bot``: whether a listing of its ip covers its time.

    ``listings`` must be disjoint per ip. The row count equals the event count.
    """
    ev = events.withColumn("_t", event_us).withColumn("_hour", floor_to("_t", HOUR_US))
    short, long_ = _spans(listings, [])
    short = short.select("_lip", "_lhour", "s", "e")
    step = (ev.join(short, (ev["ip"] == short["_lip"]) & (ev["_hour"] == short["_lhour"]) & _within(ev, short),
                    "left")
            .select(*[ev[c] for c in ev.columns], short["_lip"].isNotNull().alias("_in_short")))
    long_ = long_.select(F.col("_lip").alias("_long_ip"), F.col("s").alias("_long_s"), F.col("e").alias("_long_e"))
    cond = ((F.col("ip") == F.col("_long_ip")) & (F.col("_t") >= F.col("_long_s"))
            & (F.col("_long_e").isNull() | (F.col("_t") < F.col("_long_e"))))
    return (step.join(long_, cond, "left")
            .select(*events.columns, (F.col("_in_short") | F.col("_long_ip").isNotNull()).alias("is_bot")))
