"""Named Parquet tables under one folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinis.session import apply_defaults


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; also pins the session's SQL defaults (UTC, AQE)."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(root, name))
