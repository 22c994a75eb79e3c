"""Token queries over message texts, the batch word-count job and the
time-range read of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators import relational as rel
from affinis.session import work_dir
from affinis.sources.kafka import decoded, records_since
from affinis.sources.sinks import stage, write_text
from affinis.sources.tables import read_table

# 2024-04-01 00:00 UTC, the end of the logged month.
AS_OF_MS = 1711929600000


def _texts(spark, root):
    return decoded(read_table(spark, root, "topic_messages"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each message, with its position."""
    t = rel.tokens(_texts(spark, root), "text", keep=("topic", "partition", "offset"))
    return t.select("topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "token")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all message texts."""
    return rel.word_count(_texts(spark, root), "text")


def run_word_count(texts: DataFrame, out_dir: str, text: str = "text") -> DataFrame:
    """Batch word count: rank by count descending then word, write
    ``word<TAB>count`` lines in rank order (range-partitioned part files)."""
    ranked = stage(rel.rank_by_count(rel.word_count(texts, text),
                                     materialize=lambda df: stage(df, f"{out_dir}/sorted")), f"{out_dir}/counts")
    lines = ranked.orderBy("rank").select(
        F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("value"))
    write_text(lines, f"{out_dir}/lines")
    return ranked


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch word-count job over the message texts."""
    return run_word_count(_texts(spark, root), work_dir(spark, "word_count"))


def kafka_time_range(spark: SparkSession, root: str, days: int = 3, topic: str = "feed_click") -> DataFrame:
    """Records of ``topic`` from ``days`` before as-of up to the end, decoded."""
    recs = records_since(read_table(spark, root, "topic_messages"), topic, AS_OF_MS - days * 86_400_000)
    return decoded(recs).select("partition", "offset", "text")
