"""Partner-feed and topic pipelines against plain-Python brute force on whole tables."""

import os

import duckdb
from pyspark.sql import functions as F

from botsieve.plans import ingest
from tests.plain_decoder import decode


def _decoded_lines(root):
    rows = duckdb.sql(f"""SELECT DISTINCT file_name, line_no, "value"
                          FROM read_parquet('{os.path.join(root, "partner_lines.parquet")}')""").fetchall()
    out = []
    for f, ln, v in rows:
        d = decode(v, ("event_time",), ("type", "ip", "url"))
        if d is not None:
            out.append((f, ln, d["type"], d["ip"], d["url"], d["event_time"]))
    return out


def test_partner_feed_detection_matches_brute_force(spark, sf0001):
    events = _decoded_lines(sf0001)
    windows = {}
    for _, _, typ, ip, url, t in events:
        last = t - t % 60
        for s in range(last - 540, last + 1, 60):
            clicks, views, urls = windows.get((ip, s), (0, 0, set()))
            click = 1 if typ == "click" else 0
            windows[(ip, s)] = (clicks + click, views + 1 - click, urls | {url})
    want = sorted((ip, s, c, v, len(u)) for (ip, s), (c, v, u) in windows.items()
                  if c + v > 1000 or c // max(v, 1) > 5 or len(u) > 5)
    got = sorted(tuple(r) for r in ingest.detect_bots_partner_feed(spark, sf0001).select(
        "ip", F.unix_seconds("window_start"), "clicks", "views", "n_urls").collect())
    assert got == want
    assert want


def test_labelled_partner_events_match_brute_force(spark, sf0001):
    events = _decoded_lines(sf0001)
    listings = duckdb.sql(f"""SELECT DISTINCT ip, epoch_us(listed_at), epoch_us(expires_at)
                              FROM read_parquet('{os.path.join(sf0001, "ip_blocklist.parquet")}')""").fetchall()
    by_ip = {}
    for ip, s, e in listings:
        by_ip.setdefault(ip, []).append((s, e))
    want = {}
    for f, ln, typ, ip, url, t in events:
        us = t * 1_000_000
        want[(f, ln)] = any(s <= us and (e is None or us < e) for s, e in by_ip.get(ip, []))
    got = {(r.file_name, r.line_no): r.is_bot for r in ingest.store_labelled_partner_events(spark, sf0001).collect()}
    assert got == want


def _topic_events(root):
    rows = duckdb.sql(f"""SELECT DISTINCT "partition", "offset", "value", epoch_us("timestamp")
                          FROM read_parquet('{os.path.join(root, "kafka_records.parquet")}')""").fetchall()
    out = []
    for _, _, v, arrival in rows:
        d = decode(v.decode("utf-8", "replace"), ("unix_time", "category_id"), ("ip", "typeID"))
        if d is not None:
            out.append((d["unix_time"], d["category_id"], d["ip"], d["typeID"], arrival))
    return out


def _flagged(points, width, slide):
    windows = {}
    for t, cat, ip, typ in points:
        last = t - t % slide
        for s in range(last - width + slide, last + 1, slide):
            clicks, views, cats = windows.get((ip, s), (0, 0, set()))
            click = 1 if typ == "click" else 0
            windows[(ip, s)] = (clicks + click, views + 1 - click, cats | {cat})
    return sorted((ip, s, c, v, tuple(sorted(k))) for (ip, s), (c, v, k) in windows.items()
                  if c + v > 1000 or c // max(v, 1) > 5 or len(k) > 5)


def test_topic_detection_paths_match_brute_force(spark, sf0001):
    events = _topic_events(sf0001)
    by_event_time = _flagged([(t, c, ip, typ) for t, c, ip, typ, _ in events], 600, 60)
    got = sorted((r[0], r[1], r[2], r[3], tuple(r[4])) for r in ingest.detect_bots_event_time(spark, sf0001).select(
        "ip", F.unix_seconds("window_start"), "clicks", "views", "categories").collect())
    assert got == by_event_time and got
    by_arrival = _flagged([(a, c, ip, typ) for _, c, ip, typ, a in events], 600_000_000, 60_000_000)
    got = sorted((r[0], r[1], r[2], r[3], tuple(r[4])) for r in ingest.detect_bots_arrival_time(spark, sf0001).select(
        "ip", F.unix_micros("window_start"), "clicks", "views", "categories").collect())
    assert got == by_arrival
