"""Strict JSON decoding: hand-made cases and a brute-force check on whole tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from botsieve.functions.decode import decode_events, decode_partner_lines
from botsieve.plans import ingest
from tests.plain_decoder import decode

GOOD = '{"unix_time": 1500028835, "category_id": 1003, "ip": "172.10.0.7", "typeID": "view"}'

# Made-up record texts covering every decoding rule; (text, decodes?)
CASES = [
    (GOOD, True),
    (' ' + GOOD + '\r\n', True),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "typeID": "b", "extra": [1, {"x": null}]}', True),
    ('{"unix_time": "5", "category_id": 2, "ip": "a", "typeID": "b"}', True),
    ('{"unix_time": 5.0, "category_id": 2, "ip": "a", "typeID": "b"}', True),
    ('{"unix_time": 5e2, "category_id": 2, "ip": "a", "typeID": "b"}', True),
    ('{"unix_time": 5.5, "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"unix_time": true, "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"unix_time": null, "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": 7, "typeID": "b"}', False),
    ('{"Unix_Time": 1, "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"category_id": 2, "ip": "a", "typeID": "b"}', False),
    ("{'unix_time': 1, 'category_id': 2, 'ip': 'a', 'typeID': 'b'}", False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "typ', False),
    ('', False),
    ('[' + GOOD + ']', False),
    (GOOD + ' trailing', False),
    (GOOD + '{}', False),
    (GOOD + '], 0]', False),
    ('﻿' + GOOD, False),
    ('{"unix_time": 1, "unix_time": 2, "category_id": 2, "ip": "a", "typeID": "b"}', True),
    ('{"unix_time": 9223372036854775807, "category_id": 2, "ip": "a", "typeID": "b"}', True),
    ('{"unix_time": 9223372036854775808, "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"unix_time": "5.5", "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"unix_time": " 5", "category_id": 2, "ip": "a", "typeID": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "caf\\u00e9", "typeID": " Click"}', True),
    ('{"unix_time": 1, "category_id": 2, "ip": null, "typeID": "b"}', False),
    (None, False),
]


def test_event_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r for r in decode_events(df, F.col("text")).collect()}
    for i, (text, ok) in enumerate(CASES):
        row = got[i]
        assert row.ok is ok, text
        expected = decode(text, ("unix_time", "category_id"), ("ip", "typeID"))
        assert (expected is not None) is ok, text
        if ok:
            assert (row.unix_time, row.category_id, row.ip, row.typeID) == tuple(expected.values()), text
        else:
            assert (row.unix_time, row.category_id, row.ip, row.typeID) == (None, None, None, None)


def test_repeated_key_keeps_last(spark):
    df = spark.createDataFrame([(CASES[20][0],)], "text string")
    assert decode_events(df, F.col("text")).collect()[0].unix_time == 2


def test_partner_lines(spark):
    lines = [
        '{"type": "click", "ip": "127.0.0.1", "event_time": "1500028835", "url": "https://example.com/a"}',
        '{"type": "click", "ip": "127.0.0.1", "event_time": 1500028835, "url": "https://example.com/a"}\r',
        '{"type": "click", "ip": "127.0.0.1", "event_time": "2024-03-04T01:32:53Z", "url": "u"}',
        '{"type": "click", "ip": "127.0.0.1", "event_time": "1"}',
        '{"type": "view", "ip": "10.0.15.\r',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = decode_partner_lines(df, F.col("value")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False]
    assert rows[0].unix_time == 1500028835 and rows[1].url == "https://example.com/a"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_topic_decoding_matches_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.partition, r.offset): r for r in ingest.decode_events(spark, root).collect()}
    rows = duckdb.sql(f"""SELECT DISTINCT "partition", "offset", "value"
                          FROM read_parquet('{root}/kafka_records.parquet')""").fetchall()
    assert len(rows) == len(got)
    for p, o, v in rows:
        exp = decode(v.decode("utf-8", "replace"), ("unix_time", "category_id"), ("ip", "typeID"))
        g = got[(p, o)]
        assert ({k: g[k] for k in exp} if g.ok else None) == exp if exp else not g.ok


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_partner_decoding_matches_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.file_name, r.line_no): r for r in ingest.decode_partner_events(spark, root).collect()}
    rows = duckdb.sql(f"""SELECT DISTINCT file_name, line_no, "value"
                          FROM read_parquet('{root}/partner_lines.parquet')""").fetchall()
    n_ok = 0
    for f, ln, v in rows:
        exp = decode(v, ("event_time",), ("type", "ip", "url"))
        if exp is None:
            assert (f, ln) not in got
            continue
        n_ok += 1
        g = got[(f, ln)]
        assert (g.unix_time, g.type, g.ip, g.url) == (exp["event_time"], exp["type"], exp["ip"], exp["url"])
    assert n_ok == len(got)


def test_quarantine_and_decoded_cover_every_record(spark, odd):
    good = ingest.ingest_kafka_events(spark, odd).select("partition", "offset")
    bad = ingest.drop_malformed(spark, odd).select("partition", "offset")
    every = ingest.source_kafka(spark, odd).select("partition", "offset")
    assert good.union(bad).count() == every.count()
    assert good.intersect(bad).count() == 0
