"""Wide-column cell queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinis.operators import cells as ce
from affinis.session import work_dir
from affinis.sources.tables import read_table


def _store(spark, root):
    return read_table(spark, root, "cell_store")


def write_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write a cell table clustered by row key (AQE splits an oversized key) and read it back."""
    cells.hint("rebalance", "row_key").sortWithinPartitions(*ce.CELL_KEY).write.mode("overwrite").parquet(path)
    return cells.sparkSession.read.parquet(path)


def cells_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the incoming writes into the store; the merged table is written anew."""
    merged = ce.upsert(_store(spark, root), read_table(spark, root, "cell_puts"))
    return write_cells(merged, work_dir(spark, "cell_store_merged"))


def cells_get(spark: SparkSession, root: str) -> DataFrame:
    """Current cells of the row keys named in the incoming writes."""
    return ce.multi_get(_store(spark, root), read_table(spark, root, "cell_puts"))


def cells_scan_family(spark: SparkSession, root: str, bound: str = "pref") -> DataFrame:
    """Cells whose family sorts below ``bound``."""
    return ce.scan_family_below(_store(spark, root), bound)


def cells_scan_range(spark: SparkSession, root: str, start: str = "u00", stop: str = "u01") -> DataFrame:
    """Cells with start <= row_key < stop."""
    return ce.scan_range(_store(spark, root), start, stop)


def cells_scan_upto(spark: SparkSession, root: str, bound: str = "u000000005000") -> DataFrame:
    """Cells with row_key <= bound."""
    return ce.scan_upto(_store(spark, root), bound)
