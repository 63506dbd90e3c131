"""Action counters.

Exactly ``"click"`` is a click; every other action, including ``"Click"``,
``" click"`` and the empty string, counts as a view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK = "click"


def is_click(action: Column | str) -> Column:
    action = F.col(action) if isinstance(action, str) else action
    return action == F.lit(CLICK)


def click_count(action: Column | str) -> Column:
    return is_click(action).cast("bigint")


def with_counters(df: DataFrame, action: str = "typeID") -> DataFrame:
    """Add ``clicks`` (1 for a click, else 0) and ``views`` (1 - clicks)."""
    clicks = click_count(action)
    return df.withColumn("clicks", clicks).withColumn("views", F.lit(1).cast("bigint") - F.col("clicks"))
