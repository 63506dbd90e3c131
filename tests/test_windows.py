"""Sliding-window profiles: membership, pane merging and edge times."""

import pytest
from pyspark.sql import functions as F

from botsieve.functions.timebuckets import window_starts
from botsieve.operators.windows import event_time_profiles, sliding_profiles, sliding_totals
from botsieve.plans import detection, rates


def test_window_membership(spark):
    df = spark.range(1).select(F.explode(window_starts(F.lit(6000).cast("bigint"), 600, 60)).alias("s"))
    assert [r.s for r in df.collect()] == list(range(5460, 6001, 60))


def test_negative_and_zero_times_align_down(spark):
    df = spark.createDataFrame([(-1,), (0,), (59,)], "t bigint")
    starts = df.select("t", window_starts("t", 600, 60).alias("s")).collect()
    assert starts[0].s[-1] == -60 and starts[1].s[-1] == 0 and starts[2].s[-1] == 0
    assert all(len(r.s) == 10 for r in starts)


def test_uneven_slide(spark):
    df = spark.createDataFrame([(100,)], "t bigint")
    starts = df.select(window_starts("t", 50, 20).alias("s")).collect()[0].s
    assert starts == [60, 80, 100]


def test_profiles_equal_direct_expansion(spark):
    rows = [("a", t, t % 7, 1 if t % 3 == 0 else 0) for t in range(0, 3000, 13)]
    rows += [("b", 500, 1, 1), ("b", 500, 1, 0), ("b", 501, 2, 0)]
    df = (spark.createDataFrame(rows, "ip string, unix_time bigint, category_id bigint, clicks bigint")
          .withColumn("views", 1 - F.col("clicks")))
    got = {(r.ip, r.window_start): (r.clicks, r.views, tuple(r.categories))
           for r in sliding_profiles(df, "unix_time", 600, 60).collect()}
    want = {}
    for ip, t, c, k in rows:
        for s in range(t - t % 60 - 540, t - t % 60 + 1, 60):
            clicks, views, cats = want.get((ip, s), (0, 0, set()))
            want[(ip, s)] = (clicks + k, views + 1 - k, cats | {c})
    assert got == {key: (c, v, tuple(sorted(s))) for key, (c, v, s) in want.items()}


def test_window_bounds_are_timestamps(spark):
    df = (spark.createDataFrame([("a", 6000, 1, "click")], "ip string, unix_time bigint, category_id bigint, typeID string")
          .withColumn("clicks", F.lit(1).cast("bigint")).withColumn("views", F.lit(0).cast("bigint")))
    rows = event_time_profiles(df).select(F.unix_seconds("window_start").alias("s"),
                                          F.unix_seconds("window_end").alias("e")).collect()
    assert sorted((r.s, r.e) for r in rows)[0] == (5460, 6060)


@pytest.mark.parametrize("job", [
    detection.window_event_time,
    detection.window_arrival_time,
    detection.filter_bots,
])
def test_windows_are_not_shuffled(spark, sf0001, capsys, job):
    job(spark, sf0001).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert exchanges and not any("window_start" in line for line in exchanges)


@pytest.mark.parametrize("job", [detection.click_rate, rates.transitions])
def test_totals_gather_no_lists_of_panes(spark, sf0001, capsys, job):
    job(spark, sf0001).explain()
    assert "collect_list" not in capsys.readouterr().out


def test_totals_of_uneven_slides_and_missing_counts(spark):
    panes = spark.createDataFrame([("a", 0, None), ("a", 10, 2), ("a", 10, 3), ("a", 70, 4)], "ip string, pane_start bigint, n bigint")
    got = {r.window_start: r.n for r in sliding_totals(panes, 50, 20, ("ip",), ("n",)).collect()}
    assert got == {-40: None, -20: 5, 0: 5, 40: 4, 60: 4}
