"""Sliding windows over a stream that count every record once, however late it comes.

Nothing is kept in stream state and no watermark drops rows. Each micro-batch adds
one-minute profiles of its new records to a table, and only the windows which these
touch are merged and judged again. What a batch reads depends on the times and
offsets in it, not on how long the query has run.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.timebuckets import pane_width, window_starts_of_pane
from botsieve.operators.detection import flagged
from botsieve.operators.windows import pane_profiles, profiles_of_panes, with_window_times, within_timestamps
from botsieve.streaming.sinks import Snapshots, write_batch

RECORD_KEY = ["topic", "partition", "offset"]
OFFSETS_A_BLOCK = 100_000
PROFILE_PARTITION = 3600            # seconds; every partition that a batch touches costs a file
PROFILE_SCHEMA = ("ip string, pane_start bigint, clicks bigint, views bigint, categories array<bigint>, period bigint, "
                  "batch_id bigint")
LISTED_PARTITIONS = 1000            # a batch that touches more table partitions reads them all
DATED_UNTIL = 4_102_444_800         # 2100; times outside 1970 to 2100 share one table partition


def read_partitions(folder: str, column: str, values: DataFrame, schema: str | StructType) -> DataFrame:
    """Rows of the table at ``folder`` in the partitions of ``column`` that ``values`` holds."""
    spark = values.sparkSession
    found = [str(r[0]) for r in values.distinct().limit(LISTED_PARTITIONS + 1).collect()]
    names = "{" + ",".join(found) + "}" if len(found) <= LISTED_PARTITIONS else "*"
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(os.path.join(folder, f"{column}={names}"))
    except AnalysisException:       # none of them is written yet
        return spark.createDataFrame([], schema)


class RecordLog:
    """The topic records that a query has taken in, so that a redelivered one adds nothing.

    They are kept as ranges of offsets per topic partition. Neighbouring ranges merge, so
    the log holds one range for each stretch without a gap, however many records it covers.
    """

    def __init__(self, folder: str):
        self.ranges = Snapshots(folder, "topic string, partition int, first bigint, last bigint")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch took in, each once."""
        seen = self.ranges.before(batch.sparkSession, batch_id).toDF("_topic", "_partition", "_first", "_last")
        taken = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
                 & F.col("offset").between(F.col("_first"), F.col("_last")))
        return batch.join(seen, taken, "left_anti").dropDuplicates(RECORD_KEY)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Remember all records of the batch, seen before or not."""
        block = Window.partitionBy("topic", "partition", F.floor(F.col("offset") / OFFSETS_A_BLOCK)).orderBy("offset")
        stretch = F.col("offset") - F.dense_rank().over(block)      # the same for offsets without a gap; repeated ones share a rank
        new = (batch.select(*RECORD_KEY, stretch.alias("stretch")).groupBy("topic", "partition", "stretch")
               .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("stretch"))
        ranges = self.ranges.before(batch.sparkSession, batch_id).unionByName(new)
        before = Window.partitionBy("topic", "partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        apart = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int")
        upto = Window.partitionBy("topic", "partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
        merged = (ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(upto)).groupBy("topic", "partition", "run")
                  .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))
        self.ranges.write(merged.coalesce(1), batch_id)


def period_of(seconds: Column, width: int) -> Column:
    """Number of the period that holds an epoch second; -1 for all times outside 1970 to 2100."""
    return F.when(seconds.between(0, DATED_UNTIL), F.floor(seconds / width)).otherwise(-1).cast("bigint")


class LiveWindows:
    """Passes the flagged windows that a micro-batch touched to ``sink(windows, batch_id)``.

    The batch holds decoded records with topic, partition, offset, ok, ip, category_id,
    clicks, views and ``time_col`` in whole seconds; those that are not ok count nowhere. Windows are judged by all records so far.
    Events whose windows no timestamp can hold lie in no window. A replayed batch writes
    the same rows again.

    Windows that are over, since a later minute has begun, go once more to ``finished``, each
    in one batch and with all its records so far.
    """

    def __init__(self, folder: str, time_col: str, sink: Callable[[DataFrame, int], None],
                 config: DetectionConfig = DEFAULT, finished: Callable[[DataFrame, int], None] | None = None):
        self.clock, self.finished = Snapshots(os.path.join(folder, "clock"), "minute bigint"), finished
        self.records = RecordLog(os.path.join(folder, "records"))
        self.panes = os.path.join(folder, "hourly_profiles")
        self.time_col, self.sink, self.config = time_col, sink, config

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        size, slide = self.config.window_seconds, self.config.slide_seconds
        batch = batch.persist()
        unseen = self.records.unseen(batch, batch_id).where("ok").where(within_timestamps(self.time_col))
        panes = pane_profiles(unseen, self.time_col, size, slide).persist()
        try:
            self.records.add(batch, batch_id)
            write_batch(panes.withColumn("period", period_of(F.col("pane_start"), PROFILE_PARTITION)), self.panes, batch_id, "period")
            periods = panes.select(F.explode(F.array(*[period_of(F.col("pane_start") + d, PROFILE_PARTITION) for d in range(-size, size + 1, min(size, PROFILE_PARTITION))])))
            stored = read_partitions(self.panes, "period", periods, PROFILE_SCHEMA)
            starts = window_starts_of_pane("pane_start", pane_width(size, slide), size, slide)
            touched = panes.select("ip", F.explode(starts).alias("window_start")).distinct()
            profiles = profiles_of_panes(stored, size, slide, only=touched)
            self.sink(flagged(with_window_times(profiles, self.config), self.config), batch_id)
            if self.finished:
                self._finish(panes, batch_id)
        finally:
            for kept in (panes, batch):
                kept.unpersist()

    def _finish(self, panes: DataFrame, batch_id: int) -> None:
        """Pass on the flagged windows that ended since the last batch's latest minute."""
        spark, size, slide = panes.sparkSession, self.config.window_seconds, self.config.slide_seconds
        first, last = panes.agg(F.min("pane_start"), F.max("pane_start")).first()
        before = self.clock.before(spark, batch_id).first()
        since = first if before is None else before["minute"]
        now = since if last is None else max(since, last)
        if now is None:         # no record yet
            return
        if now > since:
            hours = spark.range(since - size, now + PROFILE_PARTITION, PROFILE_PARTITION).select(period_of(F.col("id"), PROFILE_PARTITION))
            stored = read_partitions(self.panes, "period", hours, PROFILE_SCHEMA).where(F.col("pane_start").between(since - size, now - 1))
            ended = profiles_of_panes(stored, size, slide).where((F.col("window_start") + size > since) & (F.col("window_start") + size <= now))
            self.finished(flagged(with_window_times(ended, self.config), self.config), batch_id)
        self.clock.write(spark.createDataFrame([(now,)], "minute bigint"), batch_id)
