"""Landed tables and their cleaned, deduplicated views.

All readers take the folder holding the tables as an argument. Every view
selects only the columns it needs so the Parquet scan prunes the rest, and
deduplicates on the table's delivery id. Copies of one id are identical rows,
so deduplication is a ``distinct`` over the selected columns: a hash
aggregation whose keys include the id, combined map-side and shuffled on a
key that spreads evenly whatever the addresses.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.counters import with_counters

AD_EVENTS = "ad_events"
KAFKA_RECORDS = "kafka_records"
PARTNER_LINES = "partner_lines"
IP_DETECTIONS = "ip_detections"
IP_BLOCKLIST = "ip_blocklist"
IP_PROFILES = "ip_profiles"
ROWS_PER_PARTITION = 500_000


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


PROFILE_COLUMNS = ("ip", "unix_time", "category_id", "clicks", "views")


def event_partitions(spark: SparkSession, root: str) -> int:
    """How many partitions to deal ad events to, so that a task's memory does not grow with the table.

    Adaptive execution would merge partitions by their compressed size, and aggregating these
    short rows takes over twenty times that in memory.
    """
    return max(spark.sparkContext.defaultParallelism, read_table(spark, root, AD_EVENTS).count() // ROWS_PER_PARTITION + 1)


def complete_events(spark: SparkSession, root: str) -> DataFrame:
    """Ad events whose time, category, address and action are present, with counters. Repeated
    deliveries are still in: for smallest and largest values, which they don't change."""
    return with_counters(read_table(spark, root, AD_EVENTS).dropna(subset=["unix_time", "category_id", "ip", "typeID"]))


def events(spark: SparkSession, root: str, *columns: str, near: dict[str, Column] | None = None) -> DataFrame:
    """Complete ad events, one per event id: event_id and ``columns`` (by default ``PROFILE_COLUMNS``).

    An event is complete when its time, category, address and action are present. That is
    judged in the scan, so the shuffle that removes repeated deliveries carries only the
    columns asked for, and a counter instead of the action's text.

    ``near`` names further columns, such as a stretch of time. Events of one address that are
    equal in them then meet in one partition, so grouping by these needs no shuffle of its own.
    Events for which one of them is null are left out.
    """
    columns = columns or PROFILE_COLUMNS
    complete = complete_events(spark, root)
    if near:
        complete = complete.withColumns(near).dropna(subset=list(near))
        columns = (*columns, *(c for c in near if c not in columns))
    views = "clicks" in columns and "views" in columns       # one follows from the other
    complete = complete.select("event_id", *[c for c in columns if not (views and c == "views")])
    if near:
        complete = complete.repartition(event_partitions(spark, root), "ip", *near)
    once = complete.distinct()
    return once.withColumn("views", 1 - F.col("clicks")).select("event_id", *columns) if views else once


def detections(spark: SparkSession, root: str) -> DataFrame:
    """The detection log with replayed micro-batches removed (one row per id)."""
    return (read_table(spark, root, IP_DETECTIONS)
            .select("detection_id", "batch_id", "ip", "detected_at", "rule")
            .distinct())


def blocklist_rows(spark: SparkSession, root: str, list_name: str | Column | None = None) -> DataFrame:
    """Distinct stored blocklist rows that cover at least one instant.

    A row covers [listed_at, expires_at); a null expires_at never ends and a row
    with expires_at <= listed_at covers nothing, so it is left out.
    """
    df = read_table(spark, root, IP_BLOCKLIST).select("ip", "list_name", "listed_at", "expires_at")
    if list_name is not None:
        df = df.where(F.col("list_name") == list_name)
    return (df.where(F.col("expires_at").isNull() | (F.col("expires_at") > F.col("listed_at")))
            .dropDuplicates())


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """Partial activity profiles, one row per profile id."""
    return read_table(spark, root, IP_PROFILES).distinct()
