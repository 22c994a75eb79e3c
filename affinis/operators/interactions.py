"""Weighted, deduplicated interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinis.functions.scoring import DAY_MS, DEFAULT_DECAY_RATE, decay_weight
from affinis.sources.feed import EVENT_KINDS


def weigh(events: DataFrame, as_of_ms: int, rate: float = DEFAULT_DECAY_RATE) -> DataFrame:
    """Add ``weight`` = rate ^ ceil(age in days before as_of); one row per event."""
    return events.withColumn("weight", decay_weight("ts_ms", as_of_ms, rate))


def dedup_interactions(events: DataFrame, as_of_ms: int,
                       rate: float = DEFAULT_DECAY_RATE) -> DataFrame:
    """One row per (user_id, item_id, kind) with the largest weight.

    The weight never falls as ts grows, so the largest weight is the weight of
    the latest ts: aggregate the latest ts (a cheap long max with map-side
    partial aggregation) and weigh once per triple.
    """
    latest = (events.where(F.col("kind").isin(*EVENT_KINDS))
              .groupBy("user_id", "item_id", "kind").agg(F.max("ts_ms").alias("ts_ms")))
    return latest.select("user_id", "item_id", "kind",
                         decay_weight("ts_ms", as_of_ms, rate).alias("weight"))


def lookback(events: DataFrame, as_of_ms: int, days: int) -> DataFrame:
    """Events with ts in [as_of - days x 24 h, as_of], both ends inclusive."""
    return events.where(F.col("ts_ms").between(as_of_ms - days * DAY_MS, as_of_ms))


def distinct_item_counts(interactions: DataFrame) -> DataFrame:
    """Per user: distinct items clicked and viewed (NULL when none of a kind).

    ``interactions`` holds one row per (user, item, kind), so a plain count per
    kind is the distinct count and needs no extra distinct aggregation.
    """
    return (interactions.groupBy("user_id").agg(
        F.count(F.when(F.col("kind") == "click", 1)).alias("click_pv"),
        F.count(F.when(F.col("kind") == "inview", 1)).alias("inview_pv"))
        .select("user_id",
                F.nullif(F.col("click_pv"), F.lit(0)).alias("click_pv"),
                F.nullif(F.col("inview_pv"), F.lit(0)).alias("inview_pv")))


def distinct_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id, kind) of valid events."""
    return events.select("user_id", "item_id", "kind").distinct()
