"""Tables derived from events, kept up to date while the events arrive.

Every micro-batch lands its events by the ten-minute period of their time, then derives again
only the periods that its events can change. The tables are so at all times what a batch job
would make of the events landed so far, in whatever order, however late and however often
these came, and a replayed batch writes the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from botsieve.streaming.live_windows import period_of, read_partitions
from botsieve.streaming.sinks import write_batch

PERIOD = 600
REACH = 2       # an event counts in windows of one period, which list its address for one more


def _periods(first: int, last: int) -> Column:
    """The periods ``first`` to ``last`` away; times without a period of their own (-1) stay together."""
    near = F.sequence(F.col("period") + first, F.col("period") + last)
    return F.explode(F.when(F.col("period") < 0, F.array("period")).otherwise(near)).alias("period")


class LiveTables:
    """Lands events in ``folder`` and keeps the tables at the paths in ``tables`` up to date.

    ``tables`` maps a path to a function from events to the table's rows. Rows need a column
    ``second``: the epoch second they belong to, at most 20 minutes after that of any event they
    depend on and not before it. A period that once had rows must keep some. Repeated events
    count once.
    """

    def __init__(self, folder: str, seconds: Column, tables: dict[str, Callable[[DataFrame], DataFrame]]):
        self.landed, self.seconds, self.tables = os.path.join(folder, "events"), seconds, tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("period", period_of(self.seconds, PERIOD)).persist()
        schema = StructType([*batch.schema.fields]).add("batch_id", LongType())
        touched = batch.select("period").distinct()
        write_batch(batch, self.landed, batch_id, "period")
        events = (read_partitions(self.landed, "period", touched.select(_periods(-REACH, REACH)), schema)
                  .drop("period", "batch_id").distinct().persist())
        changed = touched.select(_periods(0, REACH)).distinct()
        try:
            for path, derive in self.tables.items():
                rows = derive(events).withColumn("period", period_of(F.col("second"), PERIOD)).drop("second")
                (rows.join(changed, "period", "left_semi").hint("rebalance", F.col("period"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path))
        finally:
            events.unpersist()
            batch.unpersist()
