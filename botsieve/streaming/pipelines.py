"""Streaming pipelines: the same column logic as the batch jobs, run incrementally.

* event-time detection: decoded events, each counted once and however late,
  sliding windows, and flagged windows written every trigger to a detection log
  from which the refreshing blocklist is derived;
* arrival-time detection: windows over the record timestamp, an
  insert-if-absent blocklist and a console feed of each slide's addresses;
* ingest: topic records or partner files decoded and landed, failures
  quarantined;
* labels and request-rate listings: tables derived again, as events arrive, for
  the periods that these change.

Every query gets a stable checkpoint folder, so after a stop it resumes from
its committed offsets and state; sinks are idempotent on ``batch_id``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.counters import with_counters
from botsieve.functions.decode import decode_events, decode_partner_lines, utf8_text
from botsieve.functions.rules import is_bot
from botsieve.operators.windows import within_timestamps
from botsieve.plans.ingest import label_by_arrival, partner_windows
from botsieve.plans.partners import hot_window_ends, label_by_request_rate
from botsieve.session import checkpoint_root
from botsieve.streaming.live_tables import LiveTables
from botsieve.streaming.live_windows import RECORD_KEY, LiveWindows, RecordLog
from botsieve.streaming.sinks import DetectionLogSink, EventTableSink, InsertIfAbsentSink, write_batch

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")

SHOWN_ROWS = 100        # of a batch's finished slides; the table holds them all


def checkpoint_for(spark: SparkSession, query_name: str, checkpoint: str | None = None) -> str:
    """The query's checkpoint: ``checkpoint`` when given, else a stable folder per
    named query under the cluster's checkpoint root."""
    return checkpoint or os.path.join(checkpoint_root(spark), "streams", query_name)


def decoded_record_stream(records: DataFrame) -> DataFrame:
    """Topic records (streaming) with ok, the event fields, value_text and arrival_time."""
    texts = records.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_time"),
                           utf8_text("value").alias("value_text"))
    return decode_events(texts, F.col("value_text"))


def flagged_windows(events: DataFrame, time_col: str, config: DetectionConfig = DEFAULT,
                    watermark: str | None = DEFAULT.watermark_delay) -> DataFrame:
    """Streaming: per ip and sliding window of ``time_col``, the profile when it flags a bot."""
    ev = with_counters(events)
    if watermark:
        ev = ev.withWatermark(time_col, watermark)
    window = F.window(time_col, f"{config.window_seconds} seconds", f"{config.slide_seconds} seconds")
    agg = (ev.groupBy("ip", window.alias("w"))
           .agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
                F.collect_set("category_id").alias("cats")))
    return (agg.where(is_bot("clicks", "views", F.size("cats"), config))
            .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "clicks", "views", F.sort_array("cats").alias("categories")))


def _trigger(writer: DataStreamWriter, interval: str, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_event_time_detection(records: DataFrame, detections_path: str, query_name: str = "event_time_detection",
                               config: DetectionConfig = DEFAULT, output_mode: str = "update",
                               watermark: str | None = DEFAULT.watermark_delay,
                               available_now: bool = False, checkpoint: str | None = None,
                               blocklist_path: str | None = None) -> StreamingQuery:
    """Read topic records, detect by event time, append detections every trigger and,
    when ``blocklist_path`` is given, upsert flagged addresses with a restarting TTL.

    Update mode judges windows as they fill, so an address is listed within a trigger
    of crossing a threshold. Every record counts once, however late or often it comes.
    Append mode writes final windows only: it waits for ``watermark``, drops what comes
    later than that, and counts redelivered records again. Events at times that no
    timestamp can hold lie in no window.
    """
    events = decoded_record_stream(records).drop("value_text", "arrival_time")
    checkpoint = checkpoint_for(records.sparkSession, query_name, checkpoint)
    log = DetectionLogSink(detections_path, update_mode=output_mode == "update", blocklist_path=blocklist_path,
                           config=config)
    if output_mode == "update":
        rows, sink = with_counters(events), LiveWindows(os.path.join(checkpoint, "windows"), "unix_time", log, config)
    else:
        timed = events.where("ok").where(within_timestamps("unix_time")).withColumn("event_time", F.timestamp_seconds("unix_time"))
        rows, sink = flagged_windows(timed, "event_time", config, watermark), log
    writer = (rows.writeStream.queryName(query_name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    return _trigger(writer, config.trigger_interval, available_now).start()


def start_arrival_time_detection(records: DataFrame, blocklist_path: str, query_name: str = "arrival_time_detection",
                                 config: DetectionConfig = DEFAULT, console: bool = True,
                                 available_now: bool = False, checkpoint: str | None = None,
                                 slides_path: str | None = None) -> StreamingQuery:
    """Detect by arrival time: insert-if-absent listings, and the flagged addresses of each slide.

    An address is listed as soon as a window flags it. A slide is written to ``slides_path`` (by
    default a table in the checkpoint folder) and printed once, when it is over.
    """
    events = with_counters(decoded_record_stream(records).drop("value_text")).withColumn("arrived", F.unix_seconds("arrival_time"))
    checkpoint = checkpoint_for(records.sparkSession, query_name, checkpoint)
    slides = SlideSink(slides_path or os.path.join(checkpoint, "slides"), console)
    windows = LiveWindows(os.path.join(checkpoint, "windows"), "arrived", InsertIfAbsentSink(blocklist_path, config), config, slides)
    writer = events.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(windows)
    return _trigger(writer, "60 seconds", available_now).start()


class SlideSink:
    """Writes the flagged addresses of finished slides to a table, and shows the first of them to operators."""

    def __init__(self, path: str, console: bool = True):
        self.path, self.console = path, console

    def __call__(self, flagged: DataFrame, batch_id: int) -> None:
        write_batch(flagged.select(F.col("window_end").alias("slide_end"), "ip"), self.path, batch_id)
        if self.console:
            try:
                rows = flagged.sparkSession.read.parquet(os.path.join(self.path, f"batch_id={batch_id}"))
            except AnalysisException:   # no flagged address, no partition
                return
            print(f"{rows.count()} flagged addresses in {self.path}, batch {batch_id}")
            rows.orderBy("slide_end", "ip").show(SHOWN_ROWS, truncate=False)


def start_topic_ingest(records: DataFrame, events_path: str, quarantine_path: str,
                       query_name: str = "topic_ingest", available_now: bool = False,
                       checkpoint: str | None = None) -> StreamingQuery:
    """Land decoded topic records and quarantine the rest, each record once."""
    decoded = decoded_record_stream(records)
    checkpoint = checkpoint_for(records.sparkSession, query_name, checkpoint)
    log = RecordLog(os.path.join(checkpoint, "records"))
    table = EventTableSink(events_path, quarantine_path, RECORD_KEY, "value_text")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        unseen = log.unseen(batch, batch_id).persist()
        try:
            table(unseen, batch_id)
            log.add(batch, batch_id)
        finally:
            unseen.unpersist()
            batch.unpersist()

    writer = decoded.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT.trigger_interval)
    return writer.start()


def partner_file_lines(spark: SparkSession, folder: str, streaming: bool = True,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the JSON-line files landing in ``folder``: file_name, line_no (from 1), value.

    Each file is read whole and split on line feeds, which keeps carriage
    returns, byte-order marks and empty lines as they are; a final line feed
    ends the last line rather than starting an empty one. The file source
    remembers the files it has read, so a restarted query reads no file twice.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("wholetext", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def start_partner_ingest(spark: SparkSession, folder: str, events_path: str, quarantine_path: str,
                         query_name: str = "partner_ingest", available_now: bool = False,
                         checkpoint: str | None = None) -> StreamingQuery:
    """Land partner files as typed events as they arrive, quarantining lines that fail."""
    lines = partner_file_lines(spark, folder, streaming=True)
    decoded = decode_partner_lines(lines, F.col("value")).withColumn("is_click", F.col("type") == F.lit("click"))
    sink = EventTableSink(events_path, quarantine_path, ["file_name", "line_no"], "value")
    writer = (decoded.writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint_for(spark, query_name, checkpoint))
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT.trigger_interval)
    return writer.start()


def release_stream(detections: DataFrame, config: DetectionConfig = DEFAULT,
                   watermark: str = "10 minutes") -> DataFrame:
    """Streaming: each address's release, emitted once when its run of detections ends.

    A run is a session of detections at most the TTL apart; the session gap is
    the TTL plus one microsecond so that detections exactly one TTL apart stay
    in one run. In append mode a session is emitted once the watermark passes
    its end, i.e. after the release has happened.
    """
    gap = f"{config.ttl_seconds * 1_000_000 + 1} microseconds"
    sessions = (detections.withWatermark("detected_at", watermark)
                .groupBy("ip", F.session_window("detected_at", gap).alias("run"))
                .agg(F.max("detected_at").alias("last_detected_at")))
    return sessions.select(
        "ip", (F.col("last_detected_at") + F.make_interval(secs=F.lit(config.ttl_seconds))).alias("released_at"),
        "last_detected_at")


def rate_listings(events: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Listings by the request-rate rule: one row per burst window, from its end until the time to live is over.

    An address is listed while any of its rows covers the instant.
    """
    ends = hot_window_ends(events, config).where(within_timestamps("window_end"))
    until = F.timestamp_seconds(F.col("window_end") + config.ttl_seconds)
    return ends.select("ip", F.timestamp_seconds("window_end").alias("listed_at"), until.alias("expires_at"),
                       F.col("window_end").alias("second"))


def _start_tables(rows: DataFrame, seconds: Column, tables: dict, query_name: str, available_now: bool,
                  checkpoint: str | None) -> StreamingQuery:
    checkpoint = checkpoint_for(rows.sparkSession, query_name, checkpoint)
    writer = (rows.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(LiveTables(os.path.join(checkpoint, "tables"), seconds, tables)))
    return _trigger(writer, DEFAULT.trigger_interval, available_now).start()


def start_partner_labelling(spark: SparkSession, folder: str, events_path: str, blocklist_path: str, windows_path: str,
                            query_name: str = "partner_labelling", available_now: bool = False,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Detect bots in partner files as they land.

    Keeps three tables: every event with is_bot by the request-rate rule, the listings by that
    rule (from the batch in which a burst arrives), and the profile and verdict of every window.
    """
    lines = partner_file_lines(spark, folder, max_files_per_trigger=max_files_per_trigger)
    events = decode_partner_lines(lines, F.col("value")).where("ok").drop("ok", "value")
    tables = {events_path: lambda ev: label_by_request_rate(ev).withColumn("second", F.col("unix_time")),
              blocklist_path: rate_listings,
              windows_path: lambda ev: partner_windows(ev).withColumn("second", F.unix_seconds("window_end"))}
    return _start_tables(events, F.col("unix_time"), tables, query_name, available_now, checkpoint)


def start_rate_listing(records: DataFrame, blocklist_path: str, query_name: str = "rate_listing",
                       available_now: bool = False, checkpoint: str | None = None) -> StreamingQuery:
    """List addresses of topic records by the request-rate rule while they are active."""
    events = decoded_record_stream(records).where("ok").select(*RECORD_KEY, "ip", "unix_time")
    return _start_tables(events, F.col("unix_time"), {blocklist_path: rate_listings}, query_name, available_now, checkpoint)


def start_topic_labelling(records: DataFrame, events_path: str, query_name: str = "topic_labelling",
                          available_now: bool = False, checkpoint: str | None = None) -> StreamingQuery:
    """Store every topic event with whether its address was listed when it arrived."""
    events = decoded_record_stream(records).where("ok").drop("ok", "value_text")
    arrived = F.unix_seconds("arrival_time")
    return _start_tables(events, arrived, {events_path: lambda ev: label_by_arrival(ev).withColumn("second", arrived)},
                         query_name, available_now, checkpoint)
