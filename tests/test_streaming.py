"""Streaming queries: the final streamed result equals the batch computation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from affinis.plans import text as T
from affinis.sources.tables import read_table
from affinis.streaming import queries as Q
from affinis.streaming.counts import top_k_per_window


def test_values_and_union(spark, sf001):
    batch = read_table(spark, sf001, "topic_messages")
    values = Q.stream_kafka_values(spark, sf001)
    assert values.count() == batch.count()
    assert values.select("topic", "partition", "offset").distinct().count() == batch.count()
    union = Q.stream_union(spark, sf001)
    assert union.count() == batch.where(F.col("topic").isin("feed_click", "feed_inview")).count()


def test_running_and_batch_counts(spark, sf001):
    want = {r.word: r["count"] for r in T.word_count(spark, sf001).collect()}
    assert {r.word: r["count"] for r in Q.stream_running_count(spark, sf001).collect()} == want
    per_batch = Q.stream_batch_count(spark, sf001).groupBy("word").agg(F.sum("count").alias("count"))
    assert {r.word: r["count"] for r in per_batch.collect()} == want


def _batch_windows(spark, sf001, size=5, slide=None, topics=("chatter",)):
    from affinis.functions.text import space_tokens
    msgs = read_table(spark, sf001, "topic_messages").where(F.col("topic").isin(*topics))
    out = Counter()
    for r in msgs.select("timestamp", space_tokens(F.expr("make_valid_utf8(cast(value as string))")).alias("t")) \
            .collect():
        us = int(r.timestamp.timestamp() * 1_000_000)
        if slide:
            if us % (slide * 1_000_000) < (slide - size) * 1_000_000:
                continue
        start = us // (size * 1_000_000) * size
        for w in r.t:
            out[(start, w)] += 1
    return out


def _as_counter(df):
    return Counter({(int(r.window_start.timestamp()), r.word): r["count"] for r in df.collect()})


def test_tumbling_equals_batch(spark, sf001):
    assert _as_counter(Q.stream_tumbling_count(spark, sf001)) == _batch_windows(spark, sf001)


def test_hopping_equals_batch(spark, sf001):
    got = Q.stream_hopping_count(spark, sf001)
    assert _as_counter(got) == _batch_windows(spark, sf001, 5, 10)
    assert all(int(r.window_start.timestamp()) % 10 == 5 for r in got.select("window_start").collect())


def test_top_k(spark, sf001):
    counts = _batch_windows(spark, sf001)
    by_window = {}
    for (start, word), n in counts.items():
        by_window.setdefault(start, []).append((-n, word.encode("utf-8"), word, n))
    want = {(s, i + 1, w, n) for s, lst in by_window.items() for i, (_, _, w, n) in enumerate(sorted(lst)[:3])}
    got = {(int(r.window_start.timestamp()), r.rank, r.word, r["count"]) for r in Q.stream_top_k(spark, sf001).collect()}
    assert got == want


def test_user_pv_stream_equals_batch(spark, sf001):
    from affinis.plans.profiling import user_pv
    want = {tuple(r) for r in user_pv(spark, sf001).collect()}
    got = {tuple(r) for r in Q.stream_user_pv(spark, sf001).collect()}
    assert got == want


def test_top_k_ties_by_word(spark):
    import datetime
    t = datetime.datetime(2024, 3, 1)
    df = spark.createDataFrame([(t, "b", 2), (t, "a", 2), (t, "c", 5), (t, "d", 1)],
                               "window_start timestamp, word string, count long")
    assert [(r.rank, r.word) for r in top_k_per_window(df).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_windowed_count_survives_restart(spark, sf001):
    import tempfile
    from affinis.streaming import sources as src
    folder = tempfile.mkdtemp(prefix="affinis-restart-")
    # the records arrive in two parts split at the middle of their time span, as
    # partitions consumed side by side would deliver them
    records = read_table(spark, sf001, "topic_messages").where(F.col("topic") == "chatter") \
        .withColumn("_us", F.unix_micros("timestamp"))
    lo, hi = records.agg(F.min("_us"), F.max("_us")).first()
    middle = (lo + hi) // 2
    records = records.withColumn("_first", F.col("_us") < middle).drop("_us")
    records.where("_first").drop("_first").write.parquet(f"{folder}/source/part=0")
    texts = src.texts(src.record_stream(spark, f"{folder}/source/part=0"))
    Q.windowed_count(spark, texts, f"{folder}/job")
    records.where("NOT _first").drop("_first").write.mode("append").parquet(f"{folder}/source/part=0")
    texts = src.texts(src.record_stream(spark, f"{folder}/source/part=0"))
    final = Q.windowed_count(spark, texts, f"{folder}/job")
    assert _as_counter(final) == _batch_windows(spark, sf001)


def test_values_exactly_once_across_restart(spark, sf001):
    import tempfile
    from affinis.streaming import runner
    from affinis.streaming import sources as src
    folder = tempfile.mkdtemp(prefix="affinis-values-")
    records = read_table(spark, sf001, "topic_messages")
    # all records arrive, in two parts; the second run and a third, idle one
    # resume from the checkpoint
    records.where(F.col("offset") % 2 == 0).write.parquet(f"{folder}/source")
    runner.run(src.texts(src.record_stream(spark, f"{folder}/source")), f"{folder}/ckpt", mode="append",
               sink_path=f"{folder}/out")
    records.where(F.col("offset") % 2 == 1).write.mode("append").parquet(f"{folder}/source")
    stream = src.texts(src.record_stream(spark, f"{folder}/source"))
    runner.run(stream, f"{folder}/ckpt", mode="append", sink_path=f"{folder}/out")
    runner.run(stream, f"{folder}/ckpt", mode="append", sink_path=f"{folder}/out")
    out = spark.read.schema(stream.schema).parquet(f"{folder}/out")
    assert out.count() == records.count()
    assert out.select("topic", "partition", "offset").distinct().count() == records.count()


def test_closed_windows_are_final(spark, sf001):
    import tempfile
    from affinis.streaming import sources as src
    folder = tempfile.mkdtemp(prefix="affinis-closed-")
    records = read_table(spark, sf001, "topic_messages").where(F.col("topic") == "chatter") \
        .withColumn("_us", F.unix_micros("timestamp"))
    lo, hi = records.agg(F.min("_us"), F.max("_us")).first()
    # records arrive in two parts split at the middle of their time span
    first = records.where(F.col("_us") < (lo + hi) // 2).drop("_us")
    second = records.where(F.col("_us") >= (lo + hi) // 2).drop("_us")
    first.write.parquet(f"{folder}/source")
    Q.closed_windows(spark, src.texts(src.record_stream(spark, f"{folder}/source")), f"{folder}/job")
    second.write.mode("append").parquet(f"{folder}/source")
    closed = Q.closed_windows(spark, src.texts(src.record_stream(spark, f"{folder}/source")), f"{folder}/job")
    want = _batch_windows(spark, sf001)
    got = _as_counter(closed)
    assert got and all(want[k] == n for k, n in got.items())
    assert len(got) < len(want)


@pytest.mark.parametrize("name", ["stream_kafka_values", "stream_running_count", "stream_tumbling_count", "stream_user_pv"])
def test_tables_of_part_files_stream_like_single_files(spark, sf0001, tmp_path, name):
    for table in ("topic_messages", "feed_events"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = [sorted(map(repr, getattr(Q, name)(spark, root).collect())) for root in (sf0001, str(tmp_path))]
    assert rows[0] == rows[1] and rows[0]


def test_each_batch_is_counted_alone(spark, tmp_path):
    rows = [["a b a"], ["a c"], ["b b"]]
    for i, texts in enumerate(rows):
        (spark.createDataFrame([("t", 0, i, t.encode()) for t in texts], "topic string, partition int, offset long, value binary")
         .selectExpr("topic", "partition", "offset", "timestamp_seconds(offset) AS timestamp", "binary(NULL) AS key", "value")
         .coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic_messages.parquet"))
    got = {}
    for r in Q.stream_batch_count(spark, str(tmp_path), files_per_trigger=1).collect():
        got.setdefault(r.batch_id, {})[r.word] = r["count"]
    assert sorted(map(sorted, (d.items() for d in got.values()))) == [[("a", 1), ("c", 1)], [("a", 2), ("b", 1)], [("b", 2)]]


def test_word_count_job_over_all_topics(spark, sf001):
    want = _batch_windows(spark, sf001, topics=("feed_click", "feed_inview", "chatter"))
    assert _as_counter(Q.topic_word_count_stream(spark, sf001)) == want
