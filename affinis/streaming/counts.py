"""Streaming token counts: per batch, running, tumbling, hopping and top-k,
plus per-user distinct item counts of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.functions.text import space_tokens


def words(texts: DataFrame, keep=("timestamp",)) -> DataFrame:
    """One row per space-separated token (column ``word``)."""
    return texts.select(*keep, F.explode(space_tokens(F.col("text"))).alias("word"))


def running_counts(texts: DataFrame) -> DataFrame:
    """All-time count per token; state holds one row per distinct token."""
    return words(texts, keep=()).groupBy("word").agg(F.count("*").alias("count"))


def windowed_counts(texts: DataFrame, size_s: int = 5, lateness: str = "1 hour",
                    slide_s: int | None = None) -> DataFrame:
    """Token counts per epoch-aligned window on the message timestamp.

    Tumbling when ``slide_s`` is None. With ``slide_s`` > ``size_s`` only the
    last ``size_s`` seconds of every ``slide_s`` are counted (windows
    [k*slide + slide - size, (k+1)*slide)); the rest is ignored. The watermark
    lets state for windows older than ``lateness`` be dropped.
    """
    w = words(texts).withWatermark("timestamp", lateness)
    if slide_s is None or slide_s == size_s:
        win = F.window("timestamp", f"{size_s} seconds")
        return (w.groupBy(win.alias("w"), "word").agg(F.count("*").alias("count"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "word", "count"))
    gap_us = (slide_s - size_s) * 1_000_000
    kept = w.where(F.pmod(F.unix_micros("timestamp"), F.lit(slide_s * 1_000_000)) >= gap_us)
    win = F.window("timestamp", f"{slide_s} seconds", f"{slide_s} seconds", f"{slide_s - size_s} seconds")
    return (kept.groupBy(win.alias("w"), "word").agg(F.count("*").alias("count"))
            .select(F.col("w.start").alias("window_start"),
                    (F.col("w.start") + F.make_dt_interval(secs=F.lit(size_s))).alias("window_end"),
                    "word", "count"))


def top_k_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent tokens of each window (ties by word), on a batch of counts.

    A literal bound on the rank lets Spark keep only the top rows per task
    before the shuffle by window.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "word", "count"))


def distinct_item_counts(events: DataFrame) -> DataFrame:
    """Per user: distinct items clicked and viewed (NULL when none), streaming.

    Deduplication keeps one state row per (user, item, kind), so repeats and
    late rows count once.
    """
    return (events.dropDuplicates(["user_id", "item_id", "kind"])
            .groupBy("user_id").agg(
                F.count(F.when(F.col("kind") == "click", 1)).alias("click_pv"),
                F.count(F.when(F.col("kind") == "inview", 1)).alias("inview_pv")))
