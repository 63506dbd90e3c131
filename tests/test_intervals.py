"""Interval merging, listing policies and order-dependent operators against brute force.

Small buckets force every carry across bucket boundaries to be exercised.
"""

import random

import pytest
from pyspark.sql import functions as F

from botsieve.operators.blocklist import if_absent_listings, refresh_listings, releases
from botsieve.operators.intervals import gap_runs, merge_intervals
from botsieve.operators.sequences import trailing_counts

NO_END = None


def brute_merge(intervals):
    """Union of [s, e) intervals (e None = unbounded), touching ones merged."""
    out = []
    for s, e in sorted(intervals, key=lambda x: (x[0], float("inf") if x[1] is None else x[1])):
        if out and (out[-1][1] is None or s <= out[-1][1]):
            if out[-1][1] is not None and (e is None or e > out[-1][1]):
                out[-1][1] = e
        else:
            out.append([s, e])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_intervals_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for key in ["a", "b", "c"]:
        for _ in range(rnd.randint(1, 40)):
            s = rnd.randint(0, 500)
            e = None if rnd.random() < 0.05 else s + rnd.randint(1, 60)
            rows.append((key, s, e))
    df = spark.createDataFrame(rows, "k string, s bigint, e bigint")
    got = {(r.k, r.s, r.e) for r in merge_intervals(df, ["k"], "s", "e", bucket=37).collect()}
    want = set()
    for key in ["a", "b", "c"]:
        want |= {(key, s, e) for s, e in brute_merge([(s, e) for k, s, e in rows if k == key])}
    assert got == want


def test_merge_with_repeated_intervals_across_buckets(spark):
    rows = [("k", 0, 50), ("k", 500, 560), ("k", 500, 560), ("k", 500, 560), ("k", 530, 600), ("k", 900, None),
            ("k", 900, None), ("k", 950, 960)]
    df = spark.createDataFrame(rows, "k string, s bigint, e bigint")
    for _ in range(3):
        got = sorted((r.s, r.e) for r in merge_intervals(df.repartition(3), ["k"], "s", "e", bucket=100).collect())
        assert got == [(0, 50), (500, 600), (900, None)]


def test_gap_runs_strict_and_touching(spark):
    df = spark.createDataFrame([("x", t) for t in [0, 10, 20, 35, 45, 100]], "k string, t bigint")
    touching = sorted((r.run_start, r.run_end) for r in gap_runs(df, ["k"], "t", 10, bucket=7).collect())
    strict = sorted((r.run_start, r.run_end) for r in gap_runs(df, ["k"], "t", 10, bucket=7, strict=True).collect())
    assert touching == [(0, 20), (35, 45), (100, 100)]
    assert strict == [(0, 0), (10, 10), (20, 20), (35, 35), (45, 45), (100, 100)]


def _detections(spark, times, ip="10.0.0.1"):
    rows = [(i, ip, t) for i, t in enumerate(times)]
    return (spark.createDataFrame(rows, "detection_id bigint, ip string, s bigint")
            .select("detection_id", "ip", F.timestamp_seconds("s").alias("detected_at")))


def _secs(df, *cols):
    return sorted(tuple(r) for r in df.select(*[F.unix_seconds(c) for c in cols]).collect())


def test_refresh_policy(spark):
    det = _detections(spark, [0, 300, 700, 1300, 2000])
    assert _secs(refresh_listings(det), "listed_at", "expires_at") == [(0, 1900), (2000, 2600)]
    assert sorted(r.n_detections for r in refresh_listings(det).collect()) == [1, 4]


def test_if_absent_policy(spark):
    det = _detections(spark, [0, 300, 700, 1300, 2000])
    assert _secs(if_absent_listings(det), "listed_at", "expires_at") == [(0, 600), (700, 1300), (1300, 1900),
                                                                         (2000, 2600)]


def test_if_absent_same_time_counts_once_and_long_runs(spark):
    times = [0, 0, 599, 600, 1199, 1200, 1799]
    det = _detections(spark, times)
    assert _secs(if_absent_listings(det), "listed_at", "expires_at") == [(0, 600), (600, 1200), (1200, 1800)]


def test_releases(spark):
    det = _detections(spark, [0, 300, 700, 1300, 2000])
    assert _secs(releases(det), "released_at", "last_detected_at") == [(1900, 1300), (2600, 2000)]


@pytest.mark.parametrize("bucket", [31, 41, 1_000])
def test_trailing_counts_match_brute_force(spark, bucket):
    rnd = random.Random(11)
    top = 2 ** 63 - 1
    rows = [(k, rnd.randint(-200, 400), rnd.randint(1, 6), rnd.randint(0, 3)) for k in "pq" for _ in range(250)]
    rows += [("p", t, c, 1) for t, c in ((top, 1), (top - 5, 2), (top - 60, 3), (-top - 1, 1), (-top + 20, 2), (-top + 40, 2))]
    df = spark.createDataFrame(rows, "ip string, t bigint, c bigint, n bigint")
    got = {(r.ip, r.t): (r.n, r.n_members) for r in trailing_counts(df, "ip", "t", "c", ["n"], 30, bucket).collect()}
    assert len(got) == len({r[:2] for r in rows})
    for ip, t in got:
        inside = [r for r in rows if r[0] == ip and t - 30 <= r[1] <= t]
        assert got[ip, t] == (sum(r[3] for r in inside), len({r[2] for r in inside}))


def test_with_recent_previous_matches_brute_force(spark):
    from botsieve.operators.sequences import with_recent_previous
    rnd = random.Random(5)
    rows = [("p", rnd.randint(0, 400), i, rnd.randint(1, 5)) for i in range(200)]
    rows += [("q", rnd.choice([0, 100, 350]), 1000 + i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "ip string, t bigint, id bigint, c bigint")
    got = {(r.ip, r.id): (r.prev_t, r.prev_c) for r in
           with_recent_previous(df, "ip", "t", "id", ["c"], max_gap=20, bucket=47).collect()}
    assert len(got) == len(rows)
    for key in ["p", "q"]:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = None
        for r in ordered:
            want = (prev[1], prev[3]) if prev is not None and r[1] - prev[1] <= 20 else (None, None)
            assert got[(key, r[2])] == want
            prev = r
