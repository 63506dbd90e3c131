"""Audit and partner-traffic jobs against plain-Python brute force and made-up edge cases."""

import os
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import duckdb
import pytest
from pyspark.sql import functions as F

from botsieve.plans import audits, ingest, partners
from botsieve.sources.tables import events
from tests.test_pipelines_brute_force import _decoded_lines, _flagged
from tests.plain_decoder import decode


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_partner_labels_match_brute_force(spark, folder):
    lines = _decoded_lines(folder)
    seconds = defaultdict(Counter)
    for _, _, _, ip, _, t in lines:
        seconds[ip][t] += 1
    ends = {ip: {t + k for t in n for k in range(1, 11) if sum(n[t + k - d] for d in range(1, 11)) > 20}
            for ip, n in seconds.items()}
    want = {(f, n, typ, ip, str(t), url, any(t - 600 < e <= t for e in ends[ip])) for f, n, typ, ip, url, t in lines}
    got = partners.label_partner_traffic(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_late_and_extreme_partner_events_are_labelled(spark):
    # made-up bursts, two of them at the ends of the 64-bit range
    top, bottom = 2 ** 63 - 1, -2 ** 63
    bursts = [(ip, t) for ip, t in (("a", 1000), ("b", top - 20), ("c", bottom)) for _ in range(21)]
    later = [("a", 1000), ("a", 1001), ("a", 1609), ("a", 1610), ("b", top), ("c", bottom + 1), ("c", bottom + 700), ("d", 1001)]
    rows = partners.label_by_request_rate(spark.createDataFrame(bursts + later, "ip string, unix_time bigint")).distinct().collect()
    assert {(r.ip, r.unix_time) for r in rows if r.is_bot} == {("a", 1001), ("a", 1609), ("b", top), ("c", bottom + 1)}
    assert len(rows) == 10


def test_sites_and_categories_of_urls(spark):
    # made-up urls
    cases = [("https://me:pw@News.Example:8080/a/12-x/7-y/z?u=/9-q", "news.example", 7), ("http://a.example", "a.example", None),
             ("no scheme/5-x", "", None), ("http://[::1]:80/5-x#/6-y", "[::1]", 5), ("x://H?next=http://b/3-c", "h", None),
             ("http://a/99999999999999999999-x", "a", None), ("", "", None), ("http:///4-x", "", 4), ("http://É.example/1-", "É.example", 1)]
    rows = spark.createDataFrame(cases, "url string, site string, category bigint")
    for r in rows.select("*", partners.url_site("url").alias("s"), partners.url_category("url").alias("c")).collect():
        assert (r.s, r.c) == (r.site, r.category), r.url


def test_invalid_traffic_and_category_profiles_match_brute_force(spark, folder):
    listed = defaultdict(list)
    for ip, s, e in duckdb.sql(f"""SELECT ip, epoch_us(listed_at), epoch_us(expires_at)
                                   FROM read_parquet('{folder}/ip_blocklist.parquet')""").fetchall():
        listed[ip].append((s, e))
    sites, points = defaultdict(lambda: [0, 0, 0, 0]), []
    for _, _, typ, ip, url, t in _decoded_lines(folder):
        bot = any(s <= t * 1_000_000 and (e is None or t * 1_000_000 < e) for s, e in listed[ip])
        site = urlsplit(url).netloc.rsplit("@")[-1].split(":")[0].lower()
        click = typ == "click"
        sites[(site, t - t % 86400)] = [a + b for a, b in zip(sites[(site, t - t % 86400)], (1, click, bot, bot and click))]
        parts = [p.split("-")[0] for p in urlsplit(url).path.split("/") if "-" in p and p.split("-")[0].isdecimal()]
        points.append((t, int(parts[-1]) if parts else None, ip, typ))
    got = partners.invalid_traffic_by_site(spark, folder).withColumn("day", F.unix_seconds("day")).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in got} == sites and len(got) == len(sites)

    profiles = partners.partner_category_profiles(spark, folder).withColumn("s", F.unix_seconds("window_start"))
    profiles = profiles.drop("window_start", "window_end").collect()
    totals = defaultdict(lambda: [0, 0, set()])
    for t, category, ip, typ in points:
        for s in range(t - t % 60 - 540, t + 1, 60):
            totals[(ip, s)][typ != "click"] += 1
            totals[(ip, s)][2] |= {category} - {None}
    assert {(r.ip, r.s): [r.clicks, r.views, r.categories] for r in profiles} == {k: [c, v, sorted(n)] for k, (c, v, n) in totals.items()}
    assert all(r.is_bot == (r.clicks + r.views > 1000 or r.clicks // max(r.views, 1) > 5 or len(r.categories) > 5) for r in profiles)


def test_labels_on_arrival_match_brute_force(spark, folder):
    rows = duckdb.sql(f"""SELECT DISTINCT topic, "partition", "offset", "value", epoch_us("timestamp")
                          FROM read_parquet('{folder}/kafka_records.parquet')""").fetchall()
    found = [(key, decode(v.decode("utf-8", "replace"), ("unix_time", "category_id"), ("ip", "typeID")), t) for *key, v, t in rows]
    found = [(tuple(key), d, t) for key, d, t in found if d is not None]
    ends = defaultdict(set)
    for ip, start, *_ in _flagged([(t, d["category_id"], d["ip"], d["typeID"]) for _, d, t in found], 600_000_000, 60_000_000):
        ends[ip].add(start + 600_000_000)
    want = {key: any(e <= t < e + 600_000_000 for e in ends[d["ip"]]) for key, d, t in found}
    got = ingest.label_events_on_arrival(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset): r.is_bot for r in got} == want and len(got) == len(want)


def test_delays_are_ranked_exactly(spark):
    values = [5, 1_500_000, 1_500_000, 1_700_000, 90_000_000] * 4      # made-up delays in microseconds
    rows = spark.createDataFrame([("x", v) for v in values] + [("y", 7)], "rule string, delay bigint")
    got = {r.rule: tuple(r)[1:] for r in audits.ranked_delays(rows, "rule", "delay", {"p50": 50, "p95": 95}).collect()}
    assert got == {"x": (20, 1.5, 90.0, 90.0), "y": (1, 7e-6, 7e-6, 7e-6)}
