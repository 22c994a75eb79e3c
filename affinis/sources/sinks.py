"""Writers: text lines, quarantine folders and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(lines: DataFrame, path: str, files: int | None = None) -> None:
    """Write a one-column string DataFrame as text, replacing the folder whole.

    ``files`` fixes the number of output files (a round-robin repartition, so
    the upstream stages keep their own parallelism).
    """
    out = lines.repartition(files) if files else lines
    out.write.mode("overwrite").text(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Set rejected rows aside as Parquet, replacing the folder whole."""
    rejects.write.mode("overwrite").parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back.

    The written table cuts the lineage: a lost executor re-reads it instead of
    recomputing the upstream plan, and two consumers share one computation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
