"""Ingest jobs: the ad-events topic and partner JSON-line files.

Both inputs arrive with redeliveries: topic records are identified by
(topic, partition, offset) and partner lines by (file_name, line_no), and a
repeated delivery adds nothing. Undecodable input is kept apart as a
quarantine instead of failing the job. The streaming forms of these jobs are
in ``botsieve.streaming``; the functions here are their batch definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT
from botsieve.functions.counters import is_click, with_counters
from botsieve.functions.decode import decode_events as decode_event_text
from botsieve.functions.decode import decode_partner_lines, utf8_text
from botsieve.functions.rules import is_bot
from botsieve.functions.timebuckets import floor_to, step_number, window_starts_of_pane
from botsieve.operators.blocklist import compact
from botsieve.operators.detection import flagged
from botsieve.operators.labels import label, seconds_to_micros
from botsieve.operators.marks import label_by_marks
from botsieve.operators.windows import arrival_time_profiles, event_time_profiles, within_timestamps
from botsieve.session import cut_lineage
from botsieve.sources.kafka import (RECORD_COLUMNS, decoded_events, decoded_records, distinct_records,
                                    malformed_records, payload_text)
from botsieve.sources.tables import KAFKA_RECORDS, PARTNER_LINES, blocklist_rows, read_table

LINE_KEY = ["file_name", "line_no"]

SOURCE_KAFKA_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "key", "value", topic, "partition", "offset", "timestamp", timestampType
FROM kafka_records"""

# Key and value bytes as UTF-8 text (the landed bytes are valid UTF-8).
CAST_PAYLOAD_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode("key") AS key_text, decode("value") AS value_text
FROM kafka_records"""

TOPIC_DELIVERY_AUDIT_SQL = """
WITH ends AS (SELECT topic, "partition" AS p, MIN("offset") AS a, MAX("offset") AS b FROM kafka_records GROUP BY ALL),
every AS (SELECT topic, p, unnest(range(a, b + 1)) AS o FROM ends),
counted AS (SELECT e.topic, e.p, e.o, COUNT(k.topic) AS n, MIN(k."timestamp") AS t1, MAX(k."timestamp") AS t2
            FROM every e LEFT JOIN kafka_records k ON k.topic = e.topic AND k."partition" = e.p AND k."offset" = e.o GROUP BY ALL),
runs AS (SELECT *, o - row_number() OVER (PARTITION BY topic, p, n ORDER BY o) AS run FROM counted)
SELECT topic, p AS "partition", MIN(o) AS first_offset, MAX(o) AS last_offset, n AS deliveries, MIN(t1) AS first_arrival,
       MAX(t2) AS last_arrival
FROM runs GROUP BY topic, p, n, run"""

SOURCE_JSON_LINES_SQL = """
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, "value" FROM partner_lines"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(read_table(spark, root, KAFKA_RECORDS).select(*RECORD_COLUMNS))


def source_kafka(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records, each (topic, partition, offset) once, unchanged."""
    return _records(spark, root)


def delivery_stretches(records: DataFrame, block: int = 100_000) -> DataFrame:
    """How often each stretch of offsets was delivered: topic, partition, first_offset, last_offset,
    deliveries, first_arrival and last_arrival.

    Every row of ``records`` is a delivery. Offsets between others that never came count 0.
    Stretches are found in blocks of offsets first; only these few are put in order over a
    whole partition.
    """
    times = [F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")]
    offsets = (records.withColumn("first_arrival", F.col("timestamp")).withColumn("last_arrival", F.col("timestamp"))
               .groupBy("topic", "partition", F.col("offset").alias("first_offset")).agg(F.count("*").alias("deliveries"), *times)
               .withColumn("last_offset", F.col("first_offset")))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        """Rows with neighbours of as many deliveries made one."""
        order = Window.partitionBy(*keys).orderBy("first_offset")
        apart = ((F.col("first_offset") != F.lag("last_offset").over(order) + 1)
                 | (F.col("deliveries") != F.lag("deliveries").over(order)))
        return (rows.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(order))
                .groupBy(*keys, "run", "deliveries")
                .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), *times).drop("run"))

    in_blocks = joined(offsets.withColumn("block", step_number("first_offset", block)), "topic", "partition", "block")
    runs = joined(in_blocks.drop("block"), "topic", "partition")
    before = F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("first_offset"))
    own = F.struct("first_offset", "last_offset", "deliveries", "first_arrival", "last_arrival")
    never = F.lit(None).cast("timestamp")
    gap = F.struct((F.col("before") + 1).alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset"),
                   F.lit(0).cast("bigint").alias("deliveries"), never.alias("first_arrival"), never.alias("last_arrival"))
    return runs.withColumn("before", before).select(
        "topic", "partition", F.inline(F.when(F.col("first_offset") > F.col("before") + 1, F.array(gap, own)).otherwise(F.array(own))))


def topic_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of each topic partition by how often they were delivered."""
    return delivery_stretches(read_table(spark, root, KAFKA_RECORDS).select("topic", "partition", "offset", "timestamp"))


def cast_payload(spark: SparkSession, root: str) -> DataFrame:
    """Key and value bytes of each record as UTF-8 text."""
    return payload_text(_records(spark, root))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every record with ``ok`` and its four typed event fields (null when not ok)."""
    return decoded_records(_records(spark, root)).select(
        "partition", "offset", "ok", "unix_time", "category_id", "ip", "typeID")


def drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: records that do not decode, with their text."""
    return malformed_records(_records(spark, root))


def source_kafka_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events of the topic with their arrival time."""
    return decoded_events(_records(spark, root))


def ingest_kafka_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed event table landed from the topic, each record exactly once."""
    return decoded_events(_records(spark, root))


def decode_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: distinct records, failures, failure share and redeliveries."""
    raw = read_table(spark, root, KAFKA_RECORDS).select("topic", "partition", "offset", "value")
    per_record = (raw.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value")))
    status = decode_event_text(per_record.select("partition", "copies", utf8_text("value").alias("value_text")),
                               F.col("value_text"))
    per_partition = (status.groupBy("partition")
                     .agg(F.count(F.lit(1)).alias("records"),
                          F.count(F.when(~F.col("ok"), F.lit(1))).alias("failed"),
                          F.sum(F.col("copies") - F.lit(1)).alias("redelivered")))
    return per_partition.select("partition", "records", "failed",
                                (F.col("failed") / F.col("records")).alias("fail_share"),
                                F.col("redelivered").cast("bigint").alias("redelivered"))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PARTNER_LINES).select("file_name", "line_no", "value").distinct()


def source_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Partner file lines, each (file_name, line_no) once, text unchanged."""
    return _lines(spark, root)


def partner_events(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    """Each partner line that decodes, once: file_name, line_no and ``columns`` of type, ip, url and unix_time.

    Lines are decoded where they are read, so that only ``columns`` move to find repeated lines.
    """
    lines = read_table(spark, root, PARTNER_LINES).select(*LINE_KEY, "value")
    return decode_partner_lines(lines, F.col("value")).where("ok").select(*LINE_KEY, *columns).distinct()


def decode_partner_events(spark: SparkSession, root: str) -> DataFrame:
    """Partner lines that decode, as typed events."""
    return partner_events(spark, root, "type", "ip", "url", "unix_time")


def land_partner_events(spark: SparkSession, root: str) -> DataFrame:
    """Partner events as landed: typed fields plus is_click."""
    return decode_partner_events(spark, root).withColumn("is_click", is_click("type"))


def partner_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: distinct lines, decoded and failed lines, and deliveries."""
    raw = read_table(spark, root, PARTNER_LINES).select("file_name", "line_no", "value")
    per_line = (raw.groupBy("file_name", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value")))
    status = decode_partner_lines(per_line, F.col("value"))
    return (status.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("ok"), F.lit(1))).alias("decoded"),
                 F.count(F.when(~F.col("ok"), F.lit(1))).alias("failed"),
                 F.max("copies").alias("deliveries")))


def partner_windows(events: DataFrame) -> DataFrame:
    """Partner events (type, ip, url, unix_time) per (ip, window): clicks, views, n_urls (distinct) and is_bot.

    Requests are first combined per (ip, minute, url). A url is new to the windows that start
    after its previous minute, so counting those gives the distinct urls, and no url is copied
    into windows or collected into a set.
    """
    size, slide = DEFAULT.window_seconds, DEFAULT.slide_seconds
    timed = with_counters(events.where(within_timestamps("unix_time")), action="type")
    panes = (timed.groupBy("ip", floor_to("unix_time", slide).alias("pane"), "url")
             .agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views")))
    before = F.lag("pane").over(Window.partitionBy("ip", "url").orderBy("pane"))
    spread = panes.select("ip", "clicks", "views", "pane", before.alias("before")).select(
        "ip", "clicks", "views", "before", F.explode(window_starts_of_pane("pane", slide, size, slide)).alias("ws"))
    windows = (spread.groupBy("ip", "ws")
               .agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
                    F.count_if(F.col("before").isNull() | (F.col("before") < F.col("ws"))).alias("n_urls")))
    return windows.select("ip", F.timestamp_seconds("ws").alias("window_start"),
                          F.timestamp_seconds(F.col("ws") + F.lit(size)).alias("window_end"),
                          "clicks", "views", "n_urls", is_bot("clicks", "views", "n_urls", DEFAULT).alias("is_bot"))


def detect_bots_partner_feed(spark: SparkSession, root: str) -> DataFrame:
    """Flagged (ip, window) of the partner feed, with distinct urls in place of categories."""
    return partner_windows(decode_partner_events(spark, root)).where("is_bot").drop("is_bot")


def store_labelled_partner_events(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded partner event with is_bot: a stored listing of its ip (either
    list) covers its time."""
    ev = decode_partner_events(spark, root)
    listings = compact(blocklist_rows(spark, root), ["ip"])
    return label(ev, seconds_to_micros("unix_time"), listings).select(
        "file_name", "line_no", "type", "ip", "url", "unix_time", "is_bot")


def _kafka_events_with_counters(spark: SparkSession, root: str) -> DataFrame:
    return with_counters(decoded_events(_records(spark, root)))


def detect_bots_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Flagged (ip, event-time window) of the topic's events, by final window totals."""
    return flagged(event_time_profiles(_kafka_events_with_counters(spark, root)))


def detect_bots_arrival_time(spark: SparkSession, root: str) -> DataFrame:
    """Flagged (ip, arrival-time window) of the topic's events (arrival = record timestamp)."""
    return flagged(arrival_time_profiles(_kafka_events_with_counters(spark, root)))


def label_events_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Every topic event with is_bot: whether a window that ended in the last ten minutes flagged its address.

    Windows and labels go by arrival time, so what arrives later never changes a label.
    """
    records = read_table(spark, root, KAFKA_RECORDS).select("topic", "partition", "offset", F.col("timestamp").alias("arrival_time"),
                                                            utf8_text("value").alias("text"))
    columns = ["topic", "partition", "offset", "unix_time", "category_id", "ip", "typeID", "arrival_time"]
    events = cut_lineage(decode_event_text(records, F.col("text")).where("ok").select(columns).distinct(), "topic-events")
    return label_by_arrival(events)


def label_by_arrival(events: DataFrame) -> DataFrame:
    """Events with is_bot: each flagged window of arrivals lists its address from its end on, for the time to live."""
    ends = flagged(arrival_time_profiles(with_counters(events))).select("ip", F.unix_micros("window_end").alias("listed_from"))
    return label_by_marks(events, F.unix_micros("arrival_time"), ends, "listed_from",
                          DEFAULT.ttl_seconds * 1_000_000, DEFAULT.slide_seconds * 1_000_000)
