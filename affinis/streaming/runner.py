"""Running streaming queries to completion with checkpoints, and reading their
final results.

Windowed and running counts are written by ``foreachBatch`` into one folder
per batch id (``batch_id=N``), overwriting that folder: a batch replayed after
a failure rewrites the same folder, so the output stays exactly-once. The
final value of every key is its row from the latest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder_writer(path: str):
    """foreachBatch function writing each micro-batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def begin(stream: DataFrame, checkpoint: str, mode: str = "update", batch_fn=None,
          sink_path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a query; ``availableNow`` by default (process all input that
    exists, in as many batches as the source limits ask, then stop)."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def run(stream: DataFrame, checkpoint: str, mode: str = "update", batch_fn=None,
        sink_path: str | None = None, trigger: dict | None = None) -> None:
    """Start a query and wait for its end."""
    finish(begin(stream, checkpoint, mode, batch_fn, sink_path, trigger))


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Each key's row from the latest batch that wrote it."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    rows = reader.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def last_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the latest batch folder (complete-mode snapshots)."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    rows = reader.parquet(path)
    top = rows.agg(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == top).drop("batch_id")
