"""Windowed token counts with a watermark for each partition, and a record of what it drops.

Spark's own watermark is one for the whole query, moves between batches and
discards late rows silently. Here every partition has its own, which moves with
each of its messages, so the result doesn't depend on how messages fall into
batches. A message's watermark is the latest timestamp among the messages before
it in its partition, less the allowed lateness.

A partition may hold half of all messages. So its messages are cut into runs of
offsets: the latest timestamp before each run comes from one row per run, and
within a run from a pass in order of offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinis.functions.text import space_tokens, utf8_text
from affinis.streaming import runner

#: Offsets of a partition that are put in order together.
RUN_OFFSETS = 2_000
SECOND = 1_000_000


def mark_late(records: DataFrame, tops: DataFrame | None, size_s: int, lateness_s: int,
              run_offsets: int = RUN_OFFSETS) -> tuple[DataFrame, DataFrame]:
    """Records (partition, offset, timestamp, ...) with ``window`` (its start in
    microseconds) and ``late``, and the partitions' latest timestamps after them.

    ``tops`` (partition, top) holds the latest timestamps before these records.
    """
    at = F.unix_micros("timestamp")
    runs = records.withColumn("run", F.floor(F.col("offset") / F.lit(run_offsets)))
    latest = runs.groupBy("partition", "run").agg(F.max(at).alias("top"))
    if tops is not None:
        latest = latest.unionByName(tops.withColumn("run", F.lit(-1).cast("long")))
    earlier = Window.partitionBy("partition").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = latest.withColumn("before", F.max("top").over(earlier)).where("run >= 0").drop("top")
    in_run = Window.partitionBy("partition", "run").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    size = size_s * SECOND
    marked = runs.withColumn("own", F.max(at).over(in_run)).join(before, ["partition", "run"]) \
        .withColumn("window", at - F.pmod(at, F.lit(size))) \
        .withColumn("late", F.col("window") + size <= F.greatest("own", "before") - lateness_s * SECOND) \
        .fillna(False, ["late"])
    return marked.drop("run", "own", "before"), latest.groupBy("partition").agg(F.max("top").alias("top"))


def count_with_drops(spark: SparkSession, records: DataFrame, folder: str, size_s: int = 5, lateness_s: int = 10,
                     trigger: dict | None = None, run_offsets: int = RUN_OFFSETS) -> DataFrame:
    """Count the tokens of a stream per window, and those of dropped messages apart.

    A message is dropped if its window ended at or before its partition's
    watermark. Dropped messages go to ``folder/dropped`` (partition, offset,
    timestamp). ``records`` has partition, offset, timestamp and value; a
    partition's messages must arrive in order of offset from batch to batch, as
    they do from a broker, but may stand in any order within one.

    Each batch writes its counts, its dropped messages and the partitions' latest
    timestamps to folders of its own and starts from the timestamps of the batch
    before. A batch that is repeated after a failure replaces its folders.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        before = None if batch_id == 0 else batch.sparkSession.read.schema("partition long, top long").parquet(
            f"{folder}/tops/{batch_id - 1}")
        marked, tops = mark_late(batch, before, size_s, lateness_s, run_offsets)
        tops.write.mode("overwrite").parquet(f"{folder}/tops/{batch_id}")
        marked = marked.persist()
        marked.where("late").select("partition", "offset", "timestamp") \
            .write.mode("overwrite").parquet(f"{folder}/dropped/batch_id={batch_id}")
        words = marked.select("window", "late", F.explode(space_tokens(utf8_text("value"))).alias("word"))
        words.groupBy("window", "word").agg(F.count_if(~F.col("late")).alias("count"), F.count_if("late").alias("dropped")) \
            .write.mode("overwrite").parquet(f"{folder}/counts/batch_id={batch_id}")
        marked.unpersist()

    runner.run(records, f"{folder}/checkpoint", "append", run, trigger=trigger)
    counts = spark.read.schema("window long, word string, count long, dropped long, batch_id long") \
        .option("basePath", f"{folder}/counts").parquet(f"{folder}/counts")
    return counts.groupBy("window", "word").agg(F.sum("count").alias("count"), F.sum("dropped").alias("dropped")).select(
        F.timestamp_micros("window").alias("window_start"),
        F.timestamp_micros(F.col("window") + size_s * SECOND).alias("window_end"), "word", "count", "dropped")
