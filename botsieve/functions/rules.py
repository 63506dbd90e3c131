"""The three bot rules and their OR, as column expressions.

* volume:     clicks + views > max_requests
* ratio:      clicks integer-divided by max(views, 1) > max_ratio
              (whole-number division: 11 clicks and 2 views is not flagged)
* categories: distinct categories > max_categories
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def by_volume(clicks: Column | str, views: Column | str, max_requests: int = DEFAULT.max_requests) -> Column:
    return (_col(clicks) + _col(views)) > F.lit(max_requests)


def by_ratio(clicks: Column | str, views: Column | str, max_ratio: int = DEFAULT.max_ratio) -> Column:
    denominator = F.greatest(_col(views), F.lit(1).cast("bigint"))
    # SQL ``div`` truncates, so the ratio is a whole number as the rule intends
    return F.call_function("div", _col(clicks), denominator) > F.lit(max_ratio)


def by_categories(n_categories: Column | str, max_categories: int = DEFAULT.max_categories) -> Column:
    return _col(n_categories) > F.lit(max_categories)


def is_bot(clicks: Column | str, views: Column | str, n_categories: Column | str,
           config: DetectionConfig = DEFAULT) -> Column:
    return (by_volume(clicks, views, config.max_requests)
            | by_ratio(clicks, views, config.max_ratio)
            | by_categories(n_categories, config.max_categories))


def with_verdicts(df: DataFrame, config: DetectionConfig = DEFAULT, clicks: str = "clicks",
                  views: str = "views", n_categories: str = "n_categories") -> DataFrame:
    """Add by_volume, by_ratio, by_categories and is_bot columns."""
    return (df
            .withColumn("by_volume", by_volume(clicks, views, config.max_requests))
            .withColumn("by_ratio", by_ratio(clicks, views, config.max_ratio))
            .withColumn("by_categories", by_categories(n_categories, config.max_categories))
            .withColumn("is_bot", F.col("by_volume") | F.col("by_ratio") | F.col("by_categories")))
