"""Smart-TV usage-log queries and the ETL job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators import devicelog as dl
from affinis.session import work_dir
from affinis.sources.tables import read_table
from affinis.sources.text import read_records


def _log(spark, root):
    return read_table(spark, root, "device_log")


def devlog_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Header and event fragments of every line, noise dropped."""
    return dl.fragment_rows(_log(spark, root))


def devlog_attach_header(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the properties of its header; events before any header drop."""
    return dl.event_rows(_log(spark, root)).where("properties IS NOT NULL")


def devlog_header_map(spark: SparkSession, root: str) -> DataFrame:
    """Header properties as a map, with client type, line and version."""
    return dl.header_rows(_log(spark, root))


def devlog_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every event decoded by its layout."""
    return dl.decoded_rows(_log(spark, root)).select(
        "dt", "package_name", "start_time", "end_time", "origin", "program_name", "total_duration", "duration")


def devlog_program_views(spark: SparkSession, root: str) -> DataFrame:
    """Views and watched seconds per day and program."""
    return dl.program_views(_log(spark, root))


def tv_peak_audience(spark: SparkSession, root: str) -> DataFrame:
    """Each app's largest audience per day, and when it had it."""
    return dl.peak_audience(dl.viewings(_log(spark, root)))


def write_viewing_records(records: DataFrame, path: str) -> None:
    """Write records partitioned by dt; a rerun replaces only the days it holds.

    The rebalance hint groups rows by day for few files per day while AQE
    splits a large day across tasks.
    """
    (records.hint("rebalance", "dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))


def device_log_etl(spark: SparkSession, root: str) -> DataFrame:
    """The ETL job: flat viewing records written as a dt-partitioned table."""
    path = work_dir(spark, "viewing_records")
    write_viewing_records(dl.viewing_records(_log(spark, root)), path)
    return spark.read.schema(dl.ETL_SCHEMA).parquet(path).select(*dl.ETL_COLUMNS)


def log_records(spark: SparkSession, paths: str | list[str], marker: str = "data_log") -> DataFrame:
    """Records of device-log text files (column ``record``). ``marker`` ends a record, line ends do not."""
    return read_records(spark, paths, marker).select(F.col("value").alias("record")).where(F.trim("record") != "")


def device_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Device logs as records separated by the data_log marker within each stored text."""
    return dl.split_records(_log(spark, root))
