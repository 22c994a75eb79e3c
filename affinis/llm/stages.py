"""Results that are written once and read by later steps."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from affinis.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a new work folder and read from it.

    The shuffle files behind them are removed as soon as they are written, so a
    job of many steps needs the disk of its largest step, not of all together.
    """
    spark = rows.sparkSession
    folder, before = work_dir(spark, name), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(rows.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the folders that ``staged`` wrote for these tables, once everything made from them is written too."""
    for table in tables:
        jvm, folder = table.sparkSession._jvm, _folders.pop(table)
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
