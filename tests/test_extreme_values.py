"""Numbers at the edges of what the formats allow. All rows are made up for the tests."""

import os
import time

import pytest
from pyspark.sql import functions as F

from botsieve.functions.decode import decode_events
from botsieve.functions.timebuckets import utc_instant
from botsieve.operators.labels import label, seconds_to_micros
from botsieve.plans import audits, blocklist, detection, events, rates, state
from botsieve.streaming.sinks import DetectionLogSink, InsertIfAbsentSink, RefreshBlocklistSink

MAX = 2 ** 63 - 1
EVENT = "event_id long, unix_time long, category_id long, ip string, typeID string, arrival_time timestamp"


@pytest.mark.parametrize("number, value", [
    ("1e-30", None), ("5.0000000000000000001", None), ('"5\\n"', None), ('"5.0000000000000000001"', None), ('"1e-30"', None),
    ("5.000", 5), ("5e2", 500), ('"5.50e1"', 55), ('"1200e-2"', 12), ("0.0", 0), ('"0e-9"', 0), ("-7", -7), ("5.5e0", None),
    (str(MAX), MAX), (str(MAX + 1), None), ("9007199254740993e0", 9007199254740993), ('"9007199254740993e0"', 9007199254740993),
    ("5." + 45 * "0" + "1", None), ("5." + 45 * "0", 5), (f"{MAX}.000", MAX), ("922337203685477580.7e1", MAX)])
def test_only_whole_numbers_decode(spark, number, value):
    text = f'{{"unix_time": {number}, "category_id": 1, "ip": "a", "typeID": "view"}}'
    row = decode_events(spark.createDataFrame([(text,)], "t string"), F.col("t")).first()
    assert (row.ok, row.unix_time) == (value is not None, value)


def test_open_ended_listings_hold_at_any_time(spark):
    listings = (spark.createDataFrame([("a", None)], "ip string, expires_at timestamp")
                .withColumn("listed_at", utc_instant("2024-03-04 00:00:00")))
    times = spark.createDataFrame([("a", t) for t in (-MAX - 1, 0, 1_709_600_000, 10 ** 13, MAX)], "ip string, t long")
    labelled = {r.t: r.is_bot for r in label(times, seconds_to_micros("t"), listings).collect()}
    assert labelled == {-MAX - 1: False, 0: False, 1_709_600_000: True, 10 ** 13: True, MAX: True}


@pytest.fixture()
def event_folder(spark, tmp_dir):
    start = 1_709_600_000
    rows = [(k, start + 60 * k - late, 1, f"ip{k}", "view", start + 60 * k) for k, late in
            enumerate([0, 599, 600, 0, 30, 601, 9_000, 0])]
    rows += [(50, (start + 60) * 1000, 1, "ms", "view", start + 60), (51, -MAX - 1, 1, "low", "view", start + 240)]
    table = spark.createDataFrame(rows, EVENT.replace("timestamp", "long")).withColumn("arrival_time", F.timestamp_seconds("arrival_time"))
    table.write.parquet(os.path.join(tmp_dir, "ad_events.parquet"))
    return tmp_dir


AD_EVENT_JOBS = [
    audits.missed_listings, blocklist.label_events, blocklist.bot_traffic_share_hourly, detection.window_event_time,
    detection.window_arrival_time, detection.window_millisecond_reading, detection.filter_bots, detection.first_detection_per_ip,
    detection.click_rate, detection.path_disagreement, events.action_counters, events.arrival_lag_quantiles, events.category_click_rate,
    events.distinct_categories, events.distinct_ips_per_minute, events.event_profile, events.event_timestamp,
    events.export_events_json_lines, events.hourly_traffic_report, events.ip_activity_summary, events.late_events_audit,
    events.top_ips_per_hour, rates.detect_bots_request_rate, rates.peak_rate_per_ip, rates.rule_request_rate, rates.state_history,
    rates.top_transitions, rates.transitions, state.state_timeout, state.watermark_late_data]


@pytest.fixture(scope="module")
def folders(spark, odd, tmp_path_factory):
    """The landed tables, and the same with made-up events at both ends of 64 bits."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    for name in os.listdir(odd):
        if name != "ad_events.parquet":
            os.symlink(os.path.join(odd, name), os.path.join(folder, name))
    plain = spark.read.parquet(os.path.join(odd, "ad_events.parquet"))
    wild = [(-k, t, 987_654, ip, "view", 4_000_000_000) for k, (ip, t) in enumerate(
        [("low", -MAX - 1), ("low", -MAX), ("high", MAX), ("high", MAX - 5), ("both", MAX), ("both", -MAX - 1)], 1)]
    wild = spark.createDataFrame(wild, EVENT.replace("timestamp", "long")).withColumn("arrival_time", F.timestamp_seconds("arrival_time"))
    plain.unionByName(wild).write.parquet(os.path.join(folder, "ad_events.parquet"))
    return odd, folder


@pytest.mark.parametrize("job", AD_EVENT_JOBS, ids=lambda job: job.__name__)
def test_jobs_survive_extreme_times(spark, folders, job):
    plain, wild = (job(spark, folder) for folder in folders)
    assert plain.exceptAll(wild).isEmpty()      # the other rows stay as they are


def test_late_events_include_extreme_times(spark, event_folder):
    assert {r.ip for r in events.late_events_audit(spark, event_folder).collect()} == {"ip5", "ip6", "low"}


def test_wrong_clocks_do_not_move_the_watermark(spark, event_folder):
    accepted = state.watermark_accepted(spark.read.parquet(os.path.join(event_folder, "ad_events.parquet")))
    assert {r.ip for r in accepted.collect()} == {"ip0", "ip1", "ip2", "ip3", "ip4", "ip5", "ip7", "ms"}


@pytest.mark.parametrize("sink", [DetectionLogSink, RefreshBlocklistSink, InsertIfAbsentSink])
def test_replayed_batches_keep_their_times(spark, tmp_dir, sink):
    path = os.path.join(tmp_dir, "out")
    flagged = spark.createDataFrame([("a",)], "ip string").select(
        "ip", F.timestamp_seconds(F.lit(0)).alias("window_start"), F.timestamp_seconds(F.lit(600)).alias("window_end"))
    sink(path)(flagged, 4)
    first = spark.read.parquet(path).collect()
    time.sleep(0.01)
    sink(path)(flagged, 4)
    assert spark.read.parquet(path).collect() == first
