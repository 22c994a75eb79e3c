"""Streaming sources: message-queue records from Kafka or from files of the
same shape, and feed log lines from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.sources.kafka import decoded, kafka_options

RECORD_SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, "
                 "key binary, value binary")
CHAT_SCHEMA = "partition long, offset long, timestamp timestamp, value binary"
FEED_SCHEMA = "log_day string, kind string, line string"


def kafka_stream(spark: SparkSession, servers: str, topics, starting: str = "earliest") -> DataFrame:
    """Records of a topic set from the Kafka connector (offsets kept by the checkpoint)."""
    opts = kafka_options(servers, topics, startingOffsets=starting)
    return spark.readStream.format("kafka").options(**opts).load().select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def table_pattern(root: str, name: str) -> str:
    """A pattern for the stream reader that matches just ``<root>/<name>.parquet``.

    A file stream's plain path must be a folder. A pattern is resolved first, so
    a table is read alike whether it is one file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, folder: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` (column ``value``), with the
    arrival time as ``timestamp`` for processing-time windows."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder).withColumn("timestamp", F.current_timestamp())


def record_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Message-queue records stored as Parquet files."""
    return file_stream(spark, folder, RECORD_SCHEMA, files_per_trigger)


def texts(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, timestamp, text) with bodies decoded as UTF-8."""
    return decoded(records).select("topic", "partition", "offset", "timestamp", "text")
