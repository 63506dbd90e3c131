"""Merging intervals per key without putting a key's whole history in one task.

``interval_groups`` assigns every interval [start, end) of a key the start of
the merged group it belongs to: intervals are taken in start order and a new
group begins when an interval starts after everything before it has ended
(``touching=True`` also merges an interval that starts exactly where the
previous ones end). Runs of points no more than ``gap`` apart are the same
problem with intervals [t, t + gap].

The scan is split by time: each key's intervals are cut into buckets of their
start time and scanned per (key, bucket); what a bucket needs from earlier
ones -- the latest end so far and the start of the open group -- comes from a
small per-bucket summary, scanned per key. A key holding a large share of all
rows is therefore spread over as many tasks as it has buckets.

Times are whole numbers (microseconds for timestamps). A null end means the
interval never ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.timebuckets import floor_to
from botsieve.session import cut_lineage

NO_END = 9223372036854775807  # stands for an interval that never ends
HOUR_US = 3_600_000_000


def interval_groups(df: DataFrame, keys: list[str], start: str, end: str,
                    bucket: int = HOUR_US, touching: bool = True) -> DataFrame:
    """Add ``group_start``: the start of the merged group holding each interval.

    Rows must have a non-null ``start``; a null ``end`` is unbounded.

    One window pass per (key, bucket) finds, for every interval, the latest
    end before it in its bucket and whether it opens a group locally. The
    per-bucket summary drawn from that pass -- the bucket's latest end and its
    last local opening -- is scanned per key to give each bucket the latest end
    of earlier buckets and the group still open when it starts. An interval
    opens a group when it starts after both; the bucket's last local opening
    is a real one exactly when it starts after the carried end, so the summary
    does not depend on the carry.

    The summary and the main pass both read the input, so it is first
    checkpointed to the shared checkpoint folder: upstream work (scans,
    deduplication, pre-aggregation) runs once and the lineage is cut. Callers
    pass pre-aggregated inputs -- distinct detection times, hot windows,
    per-bucket activity -- so what is written is small next to the event table.
    """
    def after(s_col, prior):
        return (s_col > prior) if touching else (s_col >= prior)

    key_cols = [F.col(k) for k in keys]
    # the row id makes the order total: both passes must see equal intervals in one order
    rows = cut_lineage(df.withColumn("_b", floor_to(start, bucket))
                       .withColumn("_e", F.coalesce(F.col(end), F.lit(NO_END)))
                       .withColumn("_rid", F.monotonically_increasing_id()), "intervals")
    in_bucket = Window.partitionBy(*key_cols, "_b").orderBy(F.col(start), F.col("_e"), F.col("_rid"))
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    local = (rows.withColumn("_local_prior", F.max("_e").over(before))
             .withColumn("_local_open", F.col("_local_prior").isNull() | after(F.col(start), F.col("_local_prior"))))

    summary = (local.groupBy(*key_cols, "_b")
               .agg(F.max("_e").alias("_bmax"),
                    F.max(F.when(F.col("_local_open"), F.col(start))).alias("_last_local_open")))
    earlier = Window.partitionBy(*key_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry_end", F.max("_bmax").over(earlier))
    real_last_open = F.when(F.col("_carry_end").isNull() | after(F.col("_last_local_open"), F.col("_carry_end")),
                            F.col("_last_local_open"))
    summary = (summary.withColumn("_real_last_open", real_last_open)
               .select(*key_cols, "_b", "_carry_end",
                       F.last("_real_last_open", ignorenulls=True).over(earlier).alias("_inherited")))

    joined = local.join(summary, keys + ["_b"])
    opens = F.col("_local_open") & (F.col("_carry_end").isNull() | after(F.col(start), F.col("_carry_end")))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("group_start", F.coalesce(
        F.last(F.when(opens, F.col(start)), ignorenulls=True).over(upto), F.col("_inherited")))
    return out.drop("_b", "_e", "_rid", "_local_prior", "_local_open", "_carry_end", "_inherited")


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str,
                    bucket: int = HOUR_US, touching: bool = True,
                    extra: list[Column] | None = None) -> DataFrame:
    """Union of each key's intervals as maximal disjoint intervals.

    Returns ``keys``, ``start``, ``end`` (null when unbounded) and any ``extra``
    aggregates computed per merged interval.
    """
    grouped = interval_groups(df, keys, start, end, bucket, touching)
    merged_end = F.max(F.coalesce(F.col(end), F.lit(NO_END)))
    aggs = [F.min(start).alias(start), merged_end.alias(end)] + list(extra or [])
    out = grouped.groupBy(*[F.col(k) for k in keys], "group_start").agg(*aggs)
    return out.withColumn(end, F.when(F.col(end) != F.lit(NO_END), F.col(end))).drop("group_start")


def gap_runs(points: DataFrame, keys: list[str], t: str, gap: int, bucket: int = HOUR_US,
             strict: bool = False, extra: list[Column] | None = None) -> DataFrame:
    """Runs of each key's points where consecutive points are at most ``gap`` apart
    (less than ``gap`` when ``strict``). Returns keys, run_start, run_end (first and
    last point) and ``extra`` aggregates per run."""
    as_intervals = points.withColumn("_run_end", F.col(t) + F.lit(gap))
    grouped = interval_groups(as_intervals, keys, t, "_run_end", bucket, touching=not strict)
    aggs = [F.min(t).alias("run_start"), F.max(t).alias("run_end")] + list(extra or [])
    return grouped.groupBy(*[F.col(k) for k in keys], "group_start").agg(*aggs).drop("group_start")
