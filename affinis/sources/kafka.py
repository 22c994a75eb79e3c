"""Message-queue records: (topic, partition, offset, timestamp, key, value).

``read_time_range`` builds the connector read for a live cluster. The same
selection over any table of that shape is ``records_since``, which is what
the connector does after looking up offsets by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.text import utf8_text

DAY_MS = 86_400_000


def kafka_options(servers: str, topics: str | list[str], **extra) -> dict[str, str]:
    """Connector options for a topic set (comma-separated or a list)."""
    subscribed = topics if isinstance(topics, str) else ",".join(topics)
    opts = {"kafka.bootstrap.servers": servers, "subscribe": subscribed}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def time_range_options(servers: str, topic: str, as_of_ms: int, days: int) -> dict[str, str]:
    """Connector options for records from ``days`` before as-of to the latest offsets.

    ``startingTimestamp`` resolves, per partition, the earliest offset whose
    timestamp is at or after the start; the ``latest`` strategy makes a
    partition with no such record start at its end (read nothing).
    """
    return kafka_options(servers, topic,
                         startingTimestamp=as_of_ms - days * DAY_MS,
                         startingOffsetsByTimestampStrategy="latest",
                         endingOffsets="latest")


def read_time_range(spark: SparkSession, servers: str, topic: str, as_of_ms: int, days: int) -> DataFrame:
    """Batch read of ``topic`` from ``days`` before as-of up to the latest offsets."""
    return spark.read.format("kafka").options(**time_range_options(servers, topic, as_of_ms, days)).load()


def records_since(records: DataFrame, topic: str, start_ms: int) -> DataFrame:
    """Per partition of ``topic``: every record at or after the lowest offset whose
    timestamp is >= ``start_ms`` (later records with earlier times included)."""
    of_topic = records.where(F.col("topic") == topic)
    starts = (of_topic.where(F.unix_millis("timestamp") >= start_ms)
              .groupBy("partition").agg(F.min("offset").alias("start_offset")))
    # one row per topic partition: a bounded side, broadcast so that a topic
    # with few partitions never funnels its records into few join tasks
    return (of_topic.join(F.broadcast(starts), "partition")
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def decoded(records: DataFrame) -> DataFrame:
    """Records with ``text`` = value decoded as UTF-8 (malformed bytes become U+FFFD)."""
    return records.withColumn("text", utf8_text("value"))
