"""Idempotent micro-batch sinks.

``foreachBatch`` delivers each micro-batch at least once: after a failure the
last batch is replayed with the same ``batch_id``. Every sink here writes a
batch into its own ``batch_id=<n>`` partition with dynamic partition
overwrite, so a replay replaces the batch's rows instead of adding to them,
and anything derived from the stored rows (listings) is derived again.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Replace partition ``batch_id`` (inside ``partitions``) of the Parquet table at ``path`` with ``df``.

    Rows are gathered by ``partitions`` first, so that tasks don't each write a small file to all of them.
    """
    if partitions:
        df = df.hint("rebalance", *[F.col(name) for name in partitions])
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").parquet(path))


def read_stored(spark, path: str, schema: str) -> DataFrame:
    """The stored table, or an empty one with ``schema`` before the first batch.

    The table is read through Spark, so ``path`` may be on any file system the
    cluster mounts; a missing or still empty table reads as no rows.
    """
    try:
        stored = spark.read.parquet(path)
        if "batch_id" in stored.columns:
            return stored
    except AnalysisException:
        pass
    return spark.createDataFrame([], schema + ", batch_id bigint")


class Snapshots:
    """What a query has to remember from batch to batch, as one small table in ``folder``.

    Every batch writes the whole table into the slot that the batch before the last one
    used, so the last one's stays readable until the new one is complete, a replayed batch
    starts from the same table again, and storage doesn't grow with the number of batches.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batch before ``batch_id`` left it; no rows before the first."""
        try:
            return spark.read.schema(self.schema).parquet(os.path.join(self.folder, f"slot{(batch_id - 1) % 2}"))
        except AnalysisException:
            return spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.folder, f"slot{batch_id % 2}"))


def batch_time(spark, path: str, batch_id: int, written_at: Column, now=None) -> Column:
    """The time of a micro-batch: that of its rows already stored in ``path``, else ``now`` or the clock.

    A replayed batch so writes the times of its first run again.
    """
    try:
        stored = spark.read.parquet(os.path.join(path, f"batch_id={batch_id}"))
        micros = stored.agg(F.max(F.unix_micros(written_at))).first()[0]
    except AnalysisException:   # nothing stored yet
        micros = None
    if micros is None and now is not None:
        return F.lit(now).cast("timestamp")
    return F.timestamp_micros(F.lit(time.time_ns() // 1000 if micros is None else micros).cast("bigint"))


class DetectionLogSink:
    """Appends flagged windows of each micro-batch to a detection log, and when a
    blocklist path is given also upserts the flagged addresses into it.

    ``detected_at`` is the window end in append mode (final windows) and the
    batch's processing time in update mode, where a window is judged before
    it closes. The refresh-policy blocklist is derived from this log.
    """

    def __init__(self, path: str, update_mode: bool = True, blocklist_path: str | None = None,
                 config: DetectionConfig = DEFAULT):
        self.path = path
        self.update_mode = update_mode
        self.blocklist = RefreshBlocklistSink(blocklist_path, config) if blocklist_path else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        detected_at = (batch_time(batch.sparkSession, self.path, batch_id, F.col("detected_at")) if self.update_mode
                       else F.col("window_end"))
        if self.blocklist is None:
            write_batch(batch.select("ip", detected_at.alias("detected_at"), "window_start", "window_end"),
                        self.path, batch_id)
            return
        # used twice: keep the micro-batch so the stateful plan runs once
        batch = batch.persist()
        try:
            write_batch(batch.select("ip", detected_at.alias("detected_at"), "window_start", "window_end"),
                        self.path, batch_id)
            self.blocklist(batch, batch_id)
        finally:
            batch.unpersist()


class _BlocklistSink:
    """Adds listings to the blocklist at ``path`` and remembers the live ones apart from it.

    A trigger reads the live listings only, however long the list's history is. They lie in
    a hidden folder of the table, which readers of the blocklist skip.
    """

    def __init__(self, path: str, config: DetectionConfig = DEFAULT, now=None):
        self.path, self.config, self.now = path, config, now
        self.live = Snapshots(os.path.join(path, "_live"), "ip string, listed_at timestamp, expires_at timestamp")

    def listings(self, flagged: DataFrame, live: DataFrame, now: Column, until: Column) -> DataFrame:
        """The rows to add for the flagged addresses, given the live listings."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ttl = F.make_interval(secs=F.lit(self.config.ttl_seconds))
        now = batch_time(batch.sparkSession, self.path, batch_id, F.col("expires_at") - ttl, self.now)
        live = self.live.before(batch.sparkSession, batch_id).where((F.col("listed_at") <= now) & (now <= F.col("expires_at")))
        rows = self.listings(batch.select("ip").distinct(), live, now, now + ttl).persist()
        try:
            write_batch(rows, self.path, batch_id)
            both = live.unionByName(rows).groupBy("ip").agg(F.min("listed_at").alias("listed_at"), F.max("expires_at").alias("expires_at"))
            self.live.write(both, batch_id)
        finally:
            rows.unpersist()


class RefreshBlocklistSink(_BlocklistSink):
    """Upserts flagged addresses into a blocklist whose TTL restarts on every write.

    Each batch writes, per flagged address, one row from the start of its live
    listing (or now, when it has none) to now + TTL. Rows of one listing
    overlap, so compacting the table gives one row per listing; an address is
    listed at an instant exactly when some row covers it.
    """

    def listings(self, flagged: DataFrame, live: DataFrame, now: Column, until: Column) -> DataFrame:
        return flagged.join(live.select("ip", "listed_at"), "ip", "left").select(
            "ip", F.coalesce("listed_at", now).alias("listed_at"), until.alias("expires_at"))


class InsertIfAbsentSink(_BlocklistSink):
    """Lists flagged addresses for a fixed TTL only when they are not already listed."""

    def listings(self, flagged: DataFrame, live: DataFrame, now: Column, until: Column) -> DataFrame:
        return flagged.join(live.where(now < F.col("expires_at")), "ip", "left_anti").select(
            "ip", now.alias("listed_at"), until.alias("expires_at"))


class EventTableSink:
    """Lands decoded records in an event table and the rest in a quarantine table."""

    def __init__(self, events_path: str, quarantine_path: str, key: list[str], text_col: str):
        self.events_path = events_path
        self.quarantine_path = quarantine_path
        self.key = key
        self.text_col = text_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where("ok").drop("ok", self.text_col)
            bad = batch.where(~F.col("ok")).select(*self.key, self.text_col)
            write_batch(good, self.events_path, batch_id)
            write_batch(bad, self.quarantine_path, batch_id)
        finally:
            batch.unpersist()
