"""Bulk operations on a wide-column cell table (row_key, family, qualifier,
value, version): upsert, multi-get and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = CELL_KEY + ("value", "version")


def upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Newest version of every cell wins.

    At equal version a put beats the stored cell, and among puts the bytewise
    larger value wins; puts with a NULL value change nothing. One aggregate of
    a (version, source, value) maximum per cell: map-side partial maxima keep a
    hot row key from shipping all its writes to one task.
    """
    store = cells.select(*CELL_KEY, "value", "version", F.lit(0).alias("src"))
    incoming = puts.where(F.col("value").isNotNull()).select(*CELL_KEY, "value", "version", F.lit(1).alias("src"))
    best = (store.unionByName(incoming).groupBy(*CELL_KEY)
            .agg(F.max(F.struct("version", "src", "value")).alias("w")))
    return best.select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version"))


def multi_get(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the requested row keys (a left-semi join on distinct keys)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi").select(*CELL_COLUMNS)


def scan_family_below(cells: DataFrame, bound: str) -> DataFrame:
    """Cells whose family sorts below ``bound`` in byte order (pushed to the scan)."""
    return cells.where(F.col("family") < F.lit(bound)).select(*CELL_COLUMNS)


def scan_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Row keys in [start, stop) in byte order."""
    return cells.where((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop))).select(*CELL_COLUMNS)


def scan_upto(cells: DataFrame, bound: str) -> DataFrame:
    """Row keys up to and including ``bound``."""
    return cells.where(F.col("row_key") <= F.lit(bound)).select(*CELL_COLUMNS)
