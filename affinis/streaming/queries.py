"""Streaming queries over a table folder.

The message table (and the feed log) is read as a file stream from the folder
that holds it, run with an ``availableNow`` trigger and a fresh checkpoint, and
the final result is read back from the sink. Against a broker the same
pipelines take ``sources.kafka_stream`` as input and a processing-time trigger.

Windowed counts carry a one-hour watermark. Input must arrive roughly in time
order (as records of a topic do): files that each span the whole period, fed
one file per batch, would put later batches more than an hour behind the
watermark and their rows would be dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinis.session import apply_defaults, work_dir
from affinis.sources.feed import parse_feed, valid_events
from affinis.sources.sinks import stage
from affinis.streaming import counts as ct
from affinis.streaming import late
from affinis.streaming import runner
from affinis.streaming import sources as src

MESSAGES = "topic_messages"
FEED = "feed_events"
CHAT = "chat_stream"
TEXT_COLUMNS = ("topic", "partition", "offset", "timestamp", "text")
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, word string, count long"


def _texts(spark: SparkSession, root: str, topics=None, files_per_trigger: int | None = None) -> DataFrame:
    apply_defaults(spark)
    t = src.texts(src.record_stream(spark, src.table_pattern(root, MESSAGES), files_per_trigger))
    return t.where(F.col("topic").isin(*topics)) if topics else t


def _appended(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Append a stream to a Parquet sink (exactly-once via its commit log) and read it back."""
    folder = work_dir(spark, name)
    runner.run(stream, f"{folder}/checkpoint", mode="append", sink_path=f"{folder}/out")
    return spark.read.schema(stream.schema).parquet(f"{folder}/out")


def stream_kafka_values(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the three topics, body decoded to text."""
    stream = _texts(spark, root, ("feed_click", "feed_inview", "chatter"))
    return _appended(spark, stream, "stream_values").select(*TEXT_COLUMNS)


def stream_union(spark: SparkSession, root: str) -> DataFrame:
    """The click-topic and impression-topic streams merged into one."""
    clicks = _texts(spark, root, ("feed_click",))
    views = _texts(spark, root, ("feed_inview",))
    return _appended(spark, clicks.unionByName(views), "stream_union").select(*TEXT_COLUMNS)


def batch_count(spark: SparkSession, texts: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Token counts within each micro-batch, no state between batches:
    (batch_id, word, count). Against a broker, ``{"processingTime": "5 seconds"}``
    makes a batch every five seconds."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = ct.words(batch, keep=()).groupBy("word").agg(F.count("*").alias("count"))
        counts.write.mode("overwrite").parquet(f"{folder}/out/batch_id={batch_id}")

    runner.run(texts, f"{folder}/checkpoint", mode="append", batch_fn=per_batch, trigger=trigger)
    return (spark.read.schema("word string, count long, batch_id long").option("basePath", f"{folder}/out")
            .parquet(f"{folder}/out").select("batch_id", "word", "count"))


def stream_batch_count(spark: SparkSession, root: str, files_per_trigger: int = 64) -> DataFrame:
    """Token counts of each batch of at most ``files_per_trigger`` message files."""
    return batch_count(spark, _texts(spark, root, files_per_trigger=files_per_trigger),
                       work_dir(spark, "stream_batch_count"))


def running_count(spark: SparkSession, texts: DataFrame, folder: str, trigger: dict | None = None) -> None:
    """Run the all-time token count; every batch writes every key's total."""
    runner.run(ct.running_counts(texts), f"{folder}/checkpoint", mode="complete",
               batch_fn=runner.batch_folder_writer(f"{folder}/out"), trigger=trigger)


def stream_running_count(spark: SparkSession, root: str) -> DataFrame:
    """All-time count per token over all three topics."""
    folder = work_dir(spark, "stream_running_count")
    running_count(spark, _texts(spark, root), folder)
    return runner.last_snapshot(spark, f"{folder}/out", "word string, count long")


def windowed_count(spark: SparkSession, texts: DataFrame, folder: str, size_s: int = 5,
                   slide_s: int | None = None, lateness: str = "1 hour", trigger: dict | None = None) -> DataFrame:
    """Run windowed counts in update mode into per-batch folders; return the final counts."""
    runner.run(ct.windowed_counts(texts, size_s, lateness, slide_s), f"{folder}/checkpoint", mode="update",
               batch_fn=runner.batch_folder_writer(f"{folder}/out"), trigger=trigger)
    return runner.latest_per_key(spark, f"{folder}/out", ["window_start", "word"], WINDOW_SCHEMA) \
        .select("window_start", "window_end", "word", "count")


def closed_windows(spark: SparkSession, texts: DataFrame, folder: str, size_s: int = 5,
                   lateness: str = "1 hour", trigger: dict | None = None) -> DataFrame:
    """Append each window's final count to a Parquet table once the watermark
    has passed it (exactly-once through the sink's commit log); windows still
    open when the input ends stay in the checkpointed state."""
    runner.run(ct.windowed_counts(texts, size_s, lateness), f"{folder}/checkpoint", mode="append",
               sink_path=f"{folder}/closed", trigger=trigger)
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{folder}/closed")


def stream_tumbling_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per 5 s tumbling window of the chatter topic."""
    return windowed_count(spark, _texts(spark, root, ("chatter",)), work_dir(spark, "stream_tumbling"))


def stream_hopping_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over 5 s windows taken every 10 s of the chatter topic."""
    return windowed_count(spark, _texts(spark, root, ("chatter",)), work_dir(spark, "stream_hopping"),
                          size_s=5, slide_s=10)


def stream_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three most frequent tokens of each 5 s window of the chatter topic."""
    counts = windowed_count(spark, _texts(spark, root, ("chatter",)), work_dir(spark, "stream_top_k"))
    return ct.top_k_per_window(counts, k)


def topic_word_count(spark: SparkSession, texts: DataFrame, folder: str, size_s: int = 5,
                     lateness: str = "1 hour", trigger: dict | None = None) -> DataFrame:
    """Run the word-count job until its input ends, then close all windows.

    Returns every window once. On the next run with the same folder, the job
    goes on from its checkpoint.
    """
    runner.finish(*begin_word_count(texts, folder, size_s, lateness, trigger))
    return final_windows(spark, folder)


def topic_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """The streaming word-count job: three topics, 5 s windows, checkpointed output."""
    return topic_word_count(spark, _texts(spark, root, ("feed_click", "feed_inview", "chatter")),
                            work_dir(spark, "topic_word_count"))


def stream_late_drops(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per 5 s window of the chat stream, kept and dropped, with 10 s of allowed lateness."""
    apply_defaults(spark)
    records = src.file_stream(spark, src.table_pattern(root, CHAT), src.CHAT_SCHEMA)
    return late.count_with_drops(spark, records, work_dir(spark, "stream_late_drops"))


def user_pv_stream(spark: SparkSession, lines: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Per-user distinct clicked and viewed items from a stream of feed lines.

    Malformed lines go to ``folder/rejected`` by a second query on the same
    source, at the same time; the counts run in complete mode with checkpointed state.
    """
    parsed = parse_feed(lines)
    rejects = runner.begin(parsed.where(F.col("corrupt").isNotNull()).select("log_day", "kind", "corrupt"),
                           f"{folder}/checkpoint_rejects", mode="append", sink_path=f"{folder}/rejected",
                           trigger=trigger)
    counts = runner.begin(ct.distinct_item_counts(valid_events(parsed)), f"{folder}/checkpoint", mode="complete",
                          batch_fn=runner.batch_folder_writer(f"{folder}/out"), trigger=trigger)
    runner.finish(rejects, counts)
    snap = runner.last_snapshot(spark, f"{folder}/out", "user_id string, click_pv long, inview_pv long")
    return snap.select("user_id", F.nullif("click_pv", F.lit(0)).alias("click_pv"),
                       F.nullif("inview_pv", F.lit(0)).alias("inview_pv"))


def stream_user_pv(spark: SparkSession, root: str) -> DataFrame:
    """Streaming distinct clicked and viewed items per user from the feed log."""
    apply_defaults(spark)
    lines = src.file_stream(spark, src.table_pattern(root, FEED), src.FEED_SCHEMA)
    return user_pv_stream(spark, lines, work_dir(spark, "stream_user_pv"))


def begin_word_count(texts: DataFrame, folder: str, size_s: int = 5, lateness: str = "1 hour",
                     trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the word-count job: two queries, each with its own checkpoint of offsets and state.

    One writes each batch's updated windows under ``folder/out``, the other
    appends every window to ``folder/closed`` once no more can come.
    """
    counts = ct.windowed_counts(texts, size_s, lateness)
    updates = runner.begin(counts, f"{folder}/checkpoint", "update",
                           runner.batch_folder_writer(f"{folder}/out"), trigger=trigger)
    closed = runner.begin(counts, f"{folder}/checkpoint_closed", "append", sink_path=f"{folder}/closed",
                          trigger=trigger)
    return updates, closed


def final_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All windows of a word-count job whose stream has ended.

    Those still open join the closed ones through a table of their own,
    ``folder/open``. It is replaced whole each time, so when the job is run again
    and closes such a window itself, the window is not there twice.
    """
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(f"{folder}/closed")
    latest = runner.latest_per_key(spark, f"{folder}/out", ["window_start", "word"], WINDOW_SCHEMA)
    still_open = latest.join(closed.select("window_start").distinct(), "window_start", "left_anti")
    names = ["window_start", "window_end", "word", "count"]
    return closed.select(names).union(stage(still_open.select(names), f"{folder}/open"))


def start_topic_word_count(spark: SparkSession, servers: str, topics, folder: str,
                           size_s: int = 5, lateness: str = "1 hour", interval: str = "5 seconds"):
    """The word-count job against a broker: subscribe to ``topics`` and count every
    ``interval``. Returns the two running queries; once they are stopped for good,
    ``final_windows`` closes what is open."""
    apply_defaults(spark)
    return begin_word_count(src.texts(src.kafka_stream(spark, servers, topics)), folder, size_s, lateness,
                            {"processingTime": interval})
