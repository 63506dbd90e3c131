"""The ad-events topic: subscription options and record-level views.

``kafka_stream`` subscribes with Structured Streaming's Kafka source (the
connector must be on the classpath); landed records in a table have the same
schema, so every function below works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.decode import decode_events, utf8_text

TOPIC = "ad-events"
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_options(bootstrap_servers: str, topic: str = TOPIC, starting_offsets: str = "earliest",
                  group_id_prefix: str | None = None, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Offsets are tracked in the query's checkpoint, so a restarted query resumes
    where it stopped; ``starting_offsets`` applies only to a new checkpoint.
    A consumer group (``group_id_prefix``) only names the consumers.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
               "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_stream(spark: SparkSession, bootstrap_servers: str, **options) -> DataFrame:
    """Subscribe to the topic as a streaming table of raw records."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, **options)).load()


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; redelivered copies are identical rows."""
    return records.distinct()


def payload_text(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (invalid bytes as U+FFFD, nothing trimmed)."""
    return records.select("partition", "offset", utf8_text("key").alias("key_text"),
                          utf8_text("value").alias("value_text"))


def decoded_records(records: DataFrame) -> DataFrame:
    """Records with ``ok`` and the four decoded event fields, plus value_text and timestamp."""
    texts = records.select("partition", "offset", "timestamp", utf8_text("value").alias("value_text"))
    return decode_events(texts, F.col("value_text"))


def decoded_events(records: DataFrame) -> DataFrame:
    """Records that decode, as typed events with their arrival time."""
    return (decoded_records(records).where("ok")
            .select("partition", "offset", "unix_time", "category_id", "ip", "typeID",
                    F.col("timestamp").alias("arrival_time")))


def malformed_records(records: DataFrame) -> DataFrame:
    """Records that do not decode: partition, offset and the value text."""
    return decoded_records(records).where(~F.col("ok")).select("partition", "offset", "value_text")
