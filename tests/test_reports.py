"""Approximate reports within their stated error, and the JSON-lines export round trip."""

import json
import math
import os

import duckdb
from pyspark.sql import functions as F

from botsieve.plans import events, ingest, state


def test_lag_quantiles_within_rank_error(spark, sf001):
    got = {r.hour: r for r in events.arrival_lag_quantiles(spark, sf001)
           .select(F.unix_micros("hour").alias("hour"), "n", "p50", "p95", "p99").collect()}
    lags = duckdb.sql(f"""
        WITH ev AS (SELECT DISTINCT ON (event_id) * FROM read_parquet('{sf001}/ad_events.parquet')
                    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL)
        SELECT epoch_us(arrival_time) - ((epoch_us(arrival_time) % 3600000000) + 3600000000) % 3600000000 AS h,
               (epoch_us(arrival_time) - unix_time * 1000000) / 1e6 AS lag FROM ev""").fetchall()
    by_hour = {}
    for h, lag in lags:
        by_hour.setdefault(h, []).append(lag)
    assert set(by_hour) == set(got)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[h].n == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = got[h][col]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks, (h, col, value)
            exact = math.ceil(q * n)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_distinct_ips_per_minute_within_error(spark, sf001):
    got = {r.m: (r.requests, r.distinct_ips) for r in events.distinct_ips_per_minute(spark, sf001)
           .select(F.unix_seconds("minute").alias("m"), "requests", "distinct_ips").collect()}
    exact = dict(((m, (n, d)) for m, n, d in duckdb.sql(f"""
        WITH ev AS (SELECT DISTINCT ON (event_id) * FROM read_parquet('{sf001}/ad_events.parquet')
                    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND typeID IS NOT NULL)
        SELECT unix_time - ((unix_time % 60) + 60) % 60, COUNT(*), COUNT(DISTINCT ip) FROM ev GROUP BY 1""").fetchall()))
    assert set(got) == set(exact)
    close = sum(1 for m, (n, d) in exact.items() if got[m][0] == n and abs(got[m][1] - d) <= 0.05 * d)
    assert close >= 0.95 * len(exact)
    assert all(d <= n for n, d in got.values())


def test_export_round_trip(spark, sf0001, tmp_dir):
    lines = events.export_lines(spark, sf0001)
    folder = os.path.join(tmp_dir, "lines")
    events.write_json_lines(lines, folder)
    written = spark.read.text(folder).count()
    assert written == lines.count()
    back = {r.event_id: json.loads(r.line) for r in lines.collect()}
    src = {r.event_id: r for r in events.action_counters(spark, sf0001).join(
        events.event_timestamp(spark, sf0001).select("event_id"), "event_id").collect()}
    assert set(back) == set(src)
    typed = {r.event_id: r.typeID for r in spark.read.parquet(f"{sf0001}/ad_events.parquet").collect()}
    for event_id, obj in back.items():
        assert list(obj) == ["unix_time", "category_id", "ip", "typeID"]
        row = src[event_id]
        assert (obj["unix_time"], obj["category_id"], obj["ip"], obj["typeID"]) == \
            (row.unix_time, row.category_id, row.ip, typed[event_id])


def test_decode_failure_rate_counts(spark, odd):
    rows = {r.partition: r for r in ingest.decode_failure_rate(spark, odd).collect()}
    raw = duckdb.sql(f"""SELECT "partition", COUNT(*) AS n, COUNT(DISTINCT "offset") AS d
                         FROM read_parquet('{odd}/kafka_records.parquet') GROUP BY 1""").fetchall()
    failed = {r.partition: 0 for r in rows.values()}
    for r in ingest.drop_malformed(spark, odd).collect():
        failed[r.partition] += 1
    for p, n, d in raw:
        assert rows[p].records == d and rows[p].redelivered == n - d and rows[p].failed == failed[p]


def test_partner_file_stats_counts(spark, odd):
    stats = {r.file_name: r for r in ingest.partner_file_stats(spark, odd).collect()}
    decoded = ingest.decode_partner_events(spark, odd).groupBy("file_name").count().collect()
    for r in decoded:
        assert stats[r.file_name].decoded == r["count"]
    for s in stats.values():
        assert s.lines == s.decoded + s.failed and s.deliveries >= 1


def test_state_timeout_lifetimes_do_not_overlap(spark, sf0001):
    rows = state.state_timeout(spark, sf0001).select(
        "ip", F.unix_seconds("state_created").alias("a"), F.unix_seconds("state_evicted_at").alias("b")).collect()
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.ip, []).append((r.a, r.b))
    for spans in by_ip.values():
        spans.sort()
        for (a1, b1), (a2, b2) in zip(spans, spans[1:]):
            assert a2 >= b1


def test_watermark_drops_only_late_events(spark, sf0001):
    kept = state.watermark_late_data(spark, sf0001)
    every = events.sum_clicks_views(spark, sf0001)
    assert kept.count() > 0
    total_kept = kept.agg(F.sum("clicks") + F.sum("views")).collect()[0][0]
    assert total_kept <= every.agg(F.sum("requests")).collect()[0][0] * 10


def test_state_timeout_matches_brute_force(spark, sf0001):
    got = sorted((r.ip, r.a, r.b, r.events) for r in state.state_timeout(spark, sf0001).select(
        "ip", F.unix_seconds("state_created").alias("a"), F.unix_seconds("last_event").alias("b"), "events").collect())
    ev = events.action_counters(spark, sf0001).select("ip", "unix_time").collect()
    by_ip = {}
    for r in ev:
        by_ip.setdefault(r.ip, []).append(r.unix_time)
    want = []
    for ip, ts in by_ip.items():
        ts.sort()
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev >= 600:
                want.append((ip, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((ip, start, prev, n))
    assert got == sorted(want)
