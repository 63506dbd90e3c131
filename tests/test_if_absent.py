"""Fixed listings against a fold over all detections, with runs that last for days."""

import random

import pytest
from pyspark.sql import functions as F

from botsieve.config import DetectionConfig
from botsieve.operators.blocklist import if_absent_listings


@pytest.mark.parametrize("ttl", [600, 3600])
def test_listings_match_a_fold(spark, ttl):
    rng = random.Random(ttl)
    rows = [("steady", t + rng.randint(0, 3)) for t in range(-200_000, 200_000, 97)]      # detected without pause for days
    rows += [(f"ip{k}", rng.choice([rng.randint(0, 90_000), 3_600 * rng.randint(0, 20)])) for k in range(30) for _ in range(rng.randint(1, 60))]
    detections = spark.createDataFrame(rows + rows[:50], "ip string, t bigint").select("ip", F.timestamp_seconds("t").alias("detected_at"))
    expected, until = set(), {}
    for ip, t in sorted(set(rows)):
        if t >= until.get(ip, t):
            until[ip] = t + ttl
            expected.add((ip, t, t + ttl))
    found = if_absent_listings(detections, DetectionConfig(ttl_seconds=ttl)).select(
        "ip", F.unix_seconds("listed_at"), F.unix_seconds("expires_at")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_long_times_to_live_are_refused(spark):
    with pytest.raises(ValueError):
        if_absent_listings(spark.createDataFrame([], "ip string, detected_at timestamp"), DetectionConfig(ttl_seconds=3_601))
