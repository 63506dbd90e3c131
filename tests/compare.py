"""Compare a Spark result with DuckDB running the job's SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("ad_events", "kafka_records", "partner_lines", "ip_detections", "ip_blocklist", "ip_profiles")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    exprs = []
    for c, t in zip(cols, rel.types):
        q = '"' + c.replace('"', '""') + '"'
        exprs.append(f"epoch_us({q}) AS {q}" if str(t).startswith("TIMESTAMP") else q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if hasattr(v, "as_tuple"):
        return ("f", round(float(v), 6))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType
    cols = [F.unix_micros(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f.name)
            for f in df.schema.fields]
    rows = df.select(*cols).collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same(df, root: str, sql: str, allow_empty: bool = True) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows;\n"
                             f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    if not allow_empty:
        assert s_rows, "empty result"
    return len(s_rows)
