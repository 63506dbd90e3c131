"""Streams agree with the batch jobs, resume from checkpoints and replay idempotently.

Inputs are made up for the tests: small Parquet files of topic-shaped records
dropped into a folder and read one file per micro-batch.
"""

import json
import os
import datetime as dt

from pyspark.sql import functions as F

from botsieve.config import DetectionConfig
from botsieve.functions.counters import with_counters
from botsieve.streaming import pipelines
from botsieve.streaming.sinks import InsertIfAbsentSink, read_stored
from botsieve.streaming.state import keyed_history

T0 = 1709510400  # 2024-03-04 00:00:00 UTC


def _records(spark, rows, start_offset=0):
    data = []
    for i, (t, cat, ip, action) in enumerate(rows):
        value = json.dumps({"unix_time": t, "category_id": cat, "ip": ip, "typeID": action}).encode()
        data.append((None, value, "ad-events", 0, start_offset + i,
                     dt.datetime.fromtimestamp(t + 5, dt.timezone.utc), 0))
    return spark.createDataFrame(data, pipelines.RECORD_SCHEMA)


def _drop(spark, folder, name, rows, start_offset=0):
    _records(spark, rows, start_offset).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return (spark.readStream.schema(pipelines.RECORD_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "*")))


def test_event_time_detection_append_matches_batch_and_resumes(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    out = os.path.join(tmp_dir, "detections")
    bot = [(T0 + i, 1000 + (i // 10) % 8, "172.20.0.5", "view") for i in range(0, 120, 10)]
    user = [(T0 + i, 1000, "172.10.0.1", "view") for i in range(0, 120, 30)]
    _drop(spark, src, "a", bot[:6] + user)
    q = pipelines.start_event_time_detection(_stream(spark, src), out, query_name="t_event_time",
                                             output_mode="append", available_now=True,
                                             checkpoint=os.path.join(tmp_dir, "ck"))
    q.awaitTermination()
    # a second run resumes from the checkpoint: new file only, then a late sentinel closes windows
    _drop(spark, src, "b", bot[6:], start_offset=100)
    _drop(spark, src, "c", [(T0 + 4000, 1000, "10.9.9.9", "view")], start_offset=200)
    q = pipelines.start_event_time_detection(_stream(spark, src), out, query_name="t_event_time",
                                             output_mode="append", available_now=True,
                                             checkpoint=os.path.join(tmp_dir, "ck"))
    q.awaitTermination()
    got = spark.read.parquet(out)
    windows = {(r.ip, r.s) for r in got.select("ip", F.unix_seconds("window_start").alias("s")).collect()}
    assert got.count() == len(windows)
    assert {ip for ip, _ in windows} == {"172.20.0.5"}
    # batch definition over the same events
    ev = with_counters(spark.createDataFrame(bot, "unix_time bigint, category_id bigint, ip string, typeID string"))
    from botsieve.operators.detection import flagged
    from botsieve.operators.windows import event_time_profiles
    batch = {(r.ip, r.s) for r in flagged(event_time_profiles(ev))
             .select("ip", F.unix_seconds("window_start").alias("s")).collect()}
    assert windows == batch


def test_insert_if_absent_sink_is_idempotent(spark, tmp_dir):
    path = os.path.join(tmp_dir, "blocklist")
    now = dt.datetime(2024, 3, 4, 0, 10, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame([("1.1.1.1",), ("2.2.2.2",)], "ip string")
    sink = InsertIfAbsentSink(path, DetectionConfig(), now=now.strftime("%Y-%m-%d %H:%M:%S"))
    sink(batch, 0)
    sink(batch, 0)   # replay of the same batch
    assert read_stored(spark, path, "ip string").count() == 2
    sink(batch, 1)   # still listed: nothing new
    assert read_stored(spark, path, "ip string").count() == 2


def test_topic_ingest_lands_each_record_once(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    rows = [(T0 + i, 1000, "10.0.0.1", "click") for i in range(5)]
    _records(spark, rows).union(
        spark.createDataFrame([(None, b'{"unix_time": 5.5}', "ad-events", 0, 99, dt.datetime(2024, 3, 4), 0)],
                              pipelines.RECORD_SCHEMA)).coalesce(1).write.parquet(os.path.join(src, "a"))
    ev, bad = os.path.join(tmp_dir, "ev"), os.path.join(tmp_dir, "bad")
    for _ in range(2):
        pipelines.start_topic_ingest(_stream(spark, src), ev, bad, query_name="t_ingest", available_now=True,
                                     checkpoint=os.path.join(tmp_dir, "ck")).awaitTermination()
    assert spark.read.parquet(ev).count() == 5
    assert spark.read.parquet(bad).select("offset").collect()[0][0] == 99


def test_partner_file_lines_keep_raw_text(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "p1.jsonl"), "w", newline="") as f:
        f.write('{"type": "click"}\r\n\n﻿{"x": 1}\n')
    rows = pipelines.partner_file_lines(spark, folder, streaming=False).orderBy("line_no").collect()
    assert [r.value for r in rows] == ['{"type": "click"}\r', "", '﻿{"x": 1}']
    assert [r.line_no for r in rows] == [1, 2, 3]


def test_keyed_history_matches_batch_and_evicts(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    rows = [(T0 + s, 1000 + s % 7, "9.9.9.9", "click" if s % 2 else "view") for s in range(0, 1500, 50)]
    _drop(spark, src, "a", rows[:15])
    _drop(spark, src, "b", rows[15:], start_offset=100)
    events = with_counters(pipelines.decoded_record_stream(_stream(spark, src)).where("ok"))
    q = (keyed_history(events).writeStream.format("memory").queryName("t_history")
         .option("checkpointLocation", os.path.join(tmp_dir, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {r.unix_time: (r.clicks, r.views, r.n_categories) for r in spark.table("t_history").collect()}
    for s, *_ in rows:
        inside = [r for r in rows if s - 600 <= r[0] <= s]
        clicks = sum(1 for r in inside if r[3] == "click")
        assert got[s] == (clicks, len(inside) - clicks, len({r[1] for r in inside}))


def test_release_stream_emits_each_release_once(spark, tmp_dir):
    src = os.path.join(tmp_dir, "det")
    times = [0, 300, 700, 1300, 2000]
    schema = "detection_id bigint, batch_id bigint, ip string, detected_at timestamp, rule string"

    def drop(name, ts, first_id):
        rows = [(first_id + i, 0, "10.0.0.1", dt.datetime.fromtimestamp(T0 + t, dt.timezone.utc), "ratio")
                for i, t in enumerate(ts)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))

    drop("a", times[:3], 0)
    drop("b", times[3:], 10)
    drop("c", [9000], 20)   # a later detection moves the watermark past both releases
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    q = (pipelines.release_stream(stream).writeStream.format("memory").queryName("t_releases")
         .outputMode("append").option("checkpointLocation", os.path.join(tmp_dir, "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r.s - T0 for r in spark.table("t_releases").select(F.unix_seconds("released_at").alias("s")).collect())
    assert got == [1900, 2600]


def test_rate_listing_appears_with_the_burst(spark, tmp_dir):
    # made-up traffic: a burst in the first batch, the same records again, then its last events and a quiet address
    burst = [(T0 + 100 + i % 8, 1000, "9.9.9.9", "view") for i in range(25)]
    half = [(T0 + 2000, 1000, "7.7.7.7", "view")] * 11
    path, src = os.path.join(tmp_dir, "blocklist"), os.path.join(tmp_dir, "src")

    def listed(second):
        rows = spark.read.parquet(path).where((F.unix_seconds("listed_at") <= second) & (second < F.unix_seconds("expires_at")))
        return {r.ip for r in rows.select("ip").collect()}

    for name, rows, offset in (("a", burst + half, 0), ("b", half, 25), ("c", half, 100)):
        _drop(spark, src, name, rows, offset)
        pipelines.start_rate_listing(_stream(spark, src), path, available_now=True,
                                     checkpoint=os.path.join(tmp_dir, "ck")).awaitTermination()
        last = T0 + 107 + 10 + 599      # an end at most ten seconds after the burst, and the time to live
        assert listed(T0 + 108) == {"9.9.9.9"} and listed(last + 1) == set()
        assert listed(T0 + 2005) == ({"7.7.7.7"} if name == "c" else set())     # redelivered records count once


def test_live_labels_equal_batch_labels(spark, sf0001, tmp_dir):
    from botsieve.plans import ingest, partners
    lines = spark.read.parquet(os.path.join(sf0001, "partner_lines.parquet")).distinct().orderBy("file_name", "line_no").collect()
    texts = {}
    for r in lines:
        texts.setdefault(r.file_name.rsplit("/", 1)[1], []).append(r.value)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    names = sorted(texts, reverse=True)
    for name in names:
        with open(os.path.join(landing, name), "w", newline="") as f:
            f.write("\n".join(texts[name]) + "\n")
    out = {name: os.path.join(tmp_dir, name) for name in ("events", "listings", "windows", "topic")}
    pipelines.start_partner_labelling(spark, landing, out["events"], out["listings"], out["windows"], available_now=True,
                                      checkpoint=os.path.join(tmp_dir, "ck"),
                                      max_files_per_trigger=-(-len(names) // 3)).awaitTermination()

    def rows(df, *columns):
        return sorted(tuple(r) for r in df.select(*columns).collect())

    name = F.substring_index("file_name", "/", -1)
    assert rows(spark.read.parquet(out["events"]), name, "line_no", "is_bot") == rows(
        partners.label_partner_traffic(spark, sf0001), name, "line_no", "is_bot")
    columns = ["ip", F.unix_seconds("window_start"), "clicks", "views", "n_urls"]
    assert rows(spark.read.parquet(out["windows"]).where("is_bot"), *columns) == rows(
        ingest.detect_bots_partner_feed(spark, sf0001), *columns)

    records = spark.read.parquet(os.path.join(sf0001, "kafka_records.parquet"))
    halves = [records.where(F.col("offset") % 2 == k) for k in (1, 0)]
    stream = _ordered_stream(spark, os.path.join(tmp_dir, "src"), halves)
    pipelines.start_topic_labelling(stream, out["topic"], available_now=True,
                                    checkpoint=os.path.join(tmp_dir, "ck_topic")).awaitTermination()
    key = ["partition", "offset", "is_bot"]
    assert rows(spark.read.parquet(out["topic"]), *key) == rows(ingest.label_events_on_arrival(spark, sf0001), *key)


def test_arrival_time_detection_lists_once_and_prints(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    # a made-up address that clicks only: flagged by the ratio rule
    clicker = [(T0 + i, 1000, "172.20.0.9", "click") for i in range(0, 60, 5)]
    _drop(spark, src, "a", clicker + [(T0 + 3, 1000, "172.10.0.1", "view")])
    _drop(spark, src, "b", [(T0 + 4000, 1000, "10.9.9.9", "view")], start_offset=100)
    path = os.path.join(tmp_dir, "blocklist")
    pipelines.start_arrival_time_detection(_stream(spark, src), path, query_name="t_arrival", available_now=True,
                                           checkpoint=os.path.join(tmp_dir, "ck")).awaitTermination()
    listed = spark.read.parquet(path)
    assert [r.ip for r in listed.select("ip").distinct().collect()] == ["172.20.0.9"]
    assert listed.where(F.col("expires_at") <= F.col("listed_at")).count() == 0


def test_each_slide_is_printed_once_after_its_end(spark, tmp_dir, capsys):
    # made-up traffic: two addresses that only click, seen over several triggers, and one that stops clicking only
    def clicks(ip, start, n=6, action="click"):
        return [(T0 + start + i, 1000, ip, action) for i in range(n)]

    batches = [clicks("1.1.1.1", 0) + clicks("3.3.3.3", 5), clicks("2.2.2.2", 70) + clicks("3.3.3.3", 20, 3, "view"),
               clicks("1.1.1.1", 130, 1), clicks("4.4.4.4", 2_000, 1, "view")]
    records = [_records(spark, rows, 100 * k) for k, rows in enumerate(batches)]
    checkpoint, slides = os.path.join(tmp_dir, "ck"), os.path.join(tmp_dir, "slides")
    stream = _ordered_stream(spark, os.path.join(tmp_dir, "src"), records)
    pipelines.start_arrival_time_detection(stream, os.path.join(tmp_dir, "blocklist"), available_now=True, checkpoint=checkpoint,
                                           slides_path=slides).awaitTermination()
    printed = sorted((r.ip, r.s - T0) for r in spark.read.parquet(slides).select("ip", F.unix_seconds("slide_end").alias("s")).collect())
    # records arrive five seconds after their event; the third address is no bot by the end of its first minute
    assert printed == [("1.1.1.1", s) for s in range(60, 601, 60)] + [("2.2.2.2", s) for s in range(120, 661, 60)]
    assert "flagged addresses" in capsys.readouterr().out


def test_transition_stream_matches_batch_pairs(spark, tmp_dir):
    from botsieve.streaming.state import transition_stream
    src = os.path.join(tmp_dir, "src")
    # made-up traffic of two addresses, partly out of order across files
    a = [(T0 + t, 1000 + t % 4, "7.7.7.7", "view") for t in (0, 30, 30, 90, 800, 820, 1500)]
    b = [(T0 + t, 1100 + t % 3, "6.6.6.6", "click") for t in (10, 20, 700)]
    _drop(spark, src, "a", a[:4] + b[:2])
    _drop(spark, src, "b", a[4:] + b[2:], start_offset=100)
    _drop(spark, src, "c", [(T0 + 20000, 1, "1.1.1.1", "view")], start_offset=200)
    decoded = pipelines.decoded_record_stream(_stream(spark, src)).where("ok").withColumn("event_id", F.col("offset"))
    q = (transition_stream(decoded).writeStream.format("memory").queryName("t_pairs").outputMode("append")
         .option("checkpointLocation", os.path.join(tmp_dir, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.ip, r.unix_time - T0, r.from_category, r.to_category) for r in spark.table("t_pairs").collect())
    offsets = {}
    for name, rows, first in (("a", a[:4] + b[:2], 0), ("b", a[4:] + b[2:], 100)):
        for i, r in enumerate(rows):
            offsets[(r[2], r[0], i + first)] = r
    want = []
    for ip in ("7.7.7.7", "6.6.6.6"):
        seq = sorted((t, oid, r[1]) for (ipx, t, oid), r in offsets.items() if ipx == ip)
        for (t0, _, c0), (t1, _, c1) in zip(seq, seq[1:]):
            if t1 - t0 <= 600:
                want.append((ip, t1 - T0, c0, c1))
    assert got == sorted(want)


def test_refresh_blocklist_sink_restarts_ttl_and_replays_cleanly(spark, tmp_dir):
    from botsieve.streaming.sinks import RefreshBlocklistSink
    path = os.path.join(tmp_dir, "refresh")
    batch = spark.createDataFrame([("1.1.1.1",)], "ip string")
    RefreshBlocklistSink(path, now="2024-03-04 00:00:00")(batch, 0)
    second = RefreshBlocklistSink(path, now="2024-03-04 00:05:00")
    second(batch, 1)
    second(batch, 1)   # replay
    rows = sorted((r.a, r.b) for r in read_stored(spark, path, "ip string").select(
        F.date_format("listed_at", "HH:mm").alias("a"), F.date_format("expires_at", "HH:mm").alias("b")).collect())
    assert rows == [("00:00", "00:10"), ("00:00", "00:15")]
    RefreshBlocklistSink(path, now="2024-03-04 00:30:00")(batch, 2)   # expired: a new listing
    assert read_stored(spark, path, "ip string").where(F.col("batch_id") == 2).select(
        F.date_format("listed_at", "HH:mm")).collect()[0][0] == "00:30"


def _ordered_stream(spark, folder, batches):
    """One micro-batch per list of records, in this order."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"{i:02d}")
        rows.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (T0 + i, T0 + i))
    return _stream(spark, folder)


def test_live_detection_counts_late_and_redelivered_records_once(spark, tmp_dir):
    # made-up traffic: two bots whose categories come in over three batches, the last one hours late
    def visits(ip, start, categories):
        return [(start + 7 * c, 1000 + c, ip, "view") for c in categories]

    wild = [(T0 * 1000, 1, "1.1.1.1", "view"), (2 ** 63 - 1, 1, "1.1.1.1", "view"), (-2 ** 63, 1, "1.1.1.1", "view")]
    wild += visits("ms", T0 * 1000, range(7))
    clicks = [(T0 + i, 1000, "ordinary", "click") for i in range(4)]
    first = visits("late", T0, range(3)) + clicks
    second = visits("late", T0 + 90_000, range(2)) + visits("on time", T0 + 90_000, range(6))
    third = visits("late", T0, range(3, 6))

    def delivered(rows, offset):
        data = [(None, json.dumps(dict(zip(("unix_time", "category_id", "ip", "typeID"), r))).encode(), "ad-events", 0,
                 offset + i, dt.datetime(2024, 3, 4), 0) for i, r in enumerate(rows)]
        return spark.createDataFrame(data, pipelines.RECORD_SCHEMA)

    a = delivered(first, 0)
    batches = [a.union(a), delivered(wild, 99_995), a, delivered(second, 200), delivered(third, 300)]
    out, events, bad = (os.path.join(tmp_dir, name) for name in ("detections", "events", "quarantine"))
    stream = _ordered_stream(spark, os.path.join(tmp_dir, "src"), batches)
    pipelines.start_event_time_detection(stream, out, query_name="t_late", available_now=True,
                                         checkpoint=os.path.join(tmp_dir, "ck")).awaitTermination()
    pipelines.start_topic_ingest(stream, events, bad, query_name="t_once", available_now=True,
                                 checkpoint=os.path.join(tmp_dir, "ck_ingest")).awaitTermination()

    from botsieve.operators.detection import flagged
    from botsieve.operators.windows import event_time_profiles
    every = with_counters(spark.createDataFrame(first + wild + second + third,
                                                "unix_time bigint, category_id bigint, ip string, typeID string"))
    key = ["ip", F.unix_seconds("window_start").alias("s")]
    want = {tuple(r) for r in flagged(event_time_profiles(every)).select(*key).collect()}
    assert {ip for ip, _ in want} == {"late", "on time", "ms"}
    assert {tuple(r) for r in spark.read.parquet(out).select(*key).collect()} == want
    assert spark.read.parquet(events).count() == every.count()
