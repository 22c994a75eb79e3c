"""Relational basics: set operations, pair joins, word counts, sorts, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.functions.text import space_tokens


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation keeping duplicates (matched by column name)."""
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union."""
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def pair_join(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of two keyed sets."""
    return a.join(b, key, "inner")


def tokens(df: DataFrame, text: str = "text", keep=()) -> DataFrame:
    """One row per space-separated token with its 0-based position."""
    return df.select(*keep, F.posexplode(space_tokens(F.col(text))).alias("pos", "token"))


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, count) over all texts; map-side partial counts before the shuffle."""
    return (df.select(F.explode(space_tokens(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def rank_by_count(counts: DataFrame, k: int | None = None, label: str = "word",
                  materialize=None) -> DataFrame:
    """Add ``rank`` by count descending, ties by ``label``; keep the top ``k`` if given.

    With ``k`` this plans as a TakeOrderedAndProject (a per-task top-k heap);
    without it, a range-partitioned sort.
    """
    ordered = counts.orderBy(F.desc("count"), F.asc(label))
    if k is not None:
        top = ordered.limit(k)
        return top.withColumn("rank", F.row_number().over(
            Window.orderBy(F.desc("count"), F.asc(label))).cast("int"))
    return ordered_positions(ordered, materialize).withColumn("rank", F.col("pos").cast("int")).drop("pos")


def ordered_positions(ordered: DataFrame, materialize=None) -> DataFrame:
    """Add ``pos`` (1-based) to a globally sorted DataFrame.

    A range-partitioned sort leaves partition i holding keys before partition
    i + 1. Each row's monotonically increasing id encodes (partition, row within
    it); a prefix sum over the per-partition counts (one row per partition,
    broadcast) turns that into a global position without moving the data.
    ``materialize`` (writing the tagged rows as a table) guarantees that the
    counts and the rows come from one evaluation of the sort.
    """
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    if materialize is not None:
        tagged = materialize(tagged)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("pos", (F.col("_offset") + F.col("_row") + 1).cast("long"))
            .drop("_part", "_row", "_offset"))


def map_filter(df: DataFrame, column: str, factor: int, at_least: int) -> DataFrame:
    """``column * factor`` kept where it is at least ``at_least``."""
    return df.select((F.col(column) * factor).alias(column)).where(F.col(column) >= at_least)


def global_sum(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.sum(column).alias(f"sum_{column}"))
