"""The three bot rules and their OR, on hand-built profiles."""

import pytest
from pyspark.sql import functions as F

from botsieve.config import DetectionConfig
from botsieve.functions.rules import with_verdicts

# (clicks, views, n_categories, expected is_bot)
CASES = [
    (50, 50, 6, True),       # too many categories
    (500, 501, 3, True),     # too many requests
    (5000, 5, 3, True),      # high click ratio (and volume)
    (50, 50, 3, False),      # ordinary user
    (500, 500, 3, False),    # exactly 1000 requests
    (11, 2, 1, False),       # 5.5 truncates to 5
    (12, 2, 1, True),        # ratio alone
    (5, 0, 1, False),        # no views, below the limit
    (6, 0, 1, True),         # no views, above the limit
    (1, 4, 5, False),        # exactly 5 categories
    (1, 5, 6, True),         # categories alone
]


def test_classifier_cases(spark):
    df = spark.createDataFrame([(c, v, n) for c, v, n, _ in CASES], "clicks bigint, views bigint, n_categories bigint")
    got = [r.is_bot for r in with_verdicts(df).collect()]
    assert got == [e for *_, e in CASES]


def test_rule_columns_are_separate(spark):
    df = spark.createDataFrame([(12, 2, 1), (600, 401, 1), (1, 1, 9)], "clicks bigint, views bigint, n_categories bigint")
    rows = with_verdicts(df).select("by_volume", "by_ratio", "by_categories").collect()
    assert [tuple(r) for r in rows] == [(False, True, False), (True, False, False), (False, False, True)]


@pytest.mark.parametrize("limit", [0, 3, 10])
def test_thresholds_are_parameters(spark, limit):
    cfg = DetectionConfig(max_requests=limit, max_ratio=1000, max_categories=1000)
    df = spark.createDataFrame([(limit, 0, 0), (limit + 1, 0, 0)], "clicks bigint, views bigint, n_categories bigint")
    assert [r.is_bot for r in with_verdicts(df, cfg).collect()] == [False, True]


def test_null_counts_give_no_verdict_error(spark):
    df = spark.createDataFrame([(None, 1, 1)], "clicks bigint, views bigint, n_categories bigint")
    assert with_verdicts(df).select(F.col("is_bot")).collect()[0][0] is None
