"""Listings of a fixed length: every mark of an address lists it from then until ``ttl`` later.

Whether an address is listed at t depends on two marks only: the latest before the aligned
step that holds t, and the first inside that step. One row per address and listed step holds
both, so events find their label with a plain join on (ip, step). The join adds no rows and
spreads a busy address over its steps.

Times are whole numbers in one unit; none is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.timebuckets import step_number

_LAST = 9_223_372_036_854_775_807


def listed_steps(marks: DataFrame, time_col: str, ttl: int, step: int) -> DataFrame:
    """Per ip and step with a listing: ``prior``, the latest mark before the step that still
    counts in it, and ``inside``, the first mark in it. ``step`` must not exceed ``ttl``."""
    ends = (marks.groupBy("ip", step_number(time_col, step).alias("own"))
            .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last")))
    until = F.coalesce(F.try_add(F.col("last"), F.lit(ttl - 1).cast("bigint")), F.lit(_LAST))
    spread = ends.select("*", F.explode(F.sequence("own", step_number(until, step))).alias("step"))
    own = F.col("step") == F.col("own")
    return (spread.groupBy("ip", "step")
            .agg(F.max(F.when(~own, F.col("last"))).alias("prior"), F.min(F.when(own, F.col("first"))).alias("inside")))


def label_by_marks(events: DataFrame, time: Column, marks: DataFrame, mark_col: str, ttl: int, step: int) -> DataFrame:
    """Every event with ``is_bot``: whether a mark of its ip lies in (time - ttl, time]."""
    timed = events.withColumn("_time", time).withColumn("_step", step_number("_time", step))
    listed = listed_steps(marks, mark_col, ttl, step).toDF("_listed_ip", "_listed_step", "_prior", "_inside")
    joined = timed.join(listed, (F.col("ip") == F.col("_listed_ip")) & (F.col("_step") == F.col("_listed_step")), "left")
    is_bot = (F.col("_time") - F.col("_prior") < F.lit(ttl)) | (F.col("_inside") <= F.col("_time"))
    return joined.select(*events.columns, F.coalesce(is_bot, F.lit(False)).alias("is_bot"))
