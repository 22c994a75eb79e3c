"""Counts with a watermark per partition, and windows that stay open at the end of a stream."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from affinis.sources.tables import read_table
from affinis.streaming import late
from affinis.streaming import queries as Q
from affinis.streaming import sources as src

SIZE, LATENESS = 5_000_000, 10_000_000


def tokens(value):
    text = bytes(value).decode("utf-8", "replace")
    words = text.split(" ")
    while len(words) > 1 and words[-1] == "":
        words.pop()
    return [] if words == [""] and text else words


def expected(rows):
    """(window, word) to (kept, dropped), and the dropped messages; ``rows`` have microseconds ``us``."""
    tops, counts, dropped = {}, {}, set()
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        window = r.us // SIZE * SIZE
        gone = window + SIZE <= tops.get(r.partition, -10 ** 18) - LATENESS
        if gone:
            dropped.add((r.partition, r.offset))
        for word in tokens(r.value):
            counts.setdefault((window, word), [0, 0])[gone] += 1
        tops[r.partition] = max(tops.get(r.partition, r.us), r.us)
    return {k: tuple(n) for k, n in counts.items()}, dropped


def counted(df):
    rows = df.select(F.unix_micros("window_start").alias("us"), F.unix_micros("window_end").alias("end"),
                     "word", "count", "dropped").collect()
    assert all(r.end - r.us == SIZE for r in rows) and len({(r.us, r.word) for r in rows}) == len(rows)
    return {(r.us, r.word): (r["count"], r.dropped) for r in rows}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whole_table(spark, sf001, odd, table):
    root = sf001 if table == "sf0.01" else odd
    rows = read_table(spark, root, "chat_stream").withColumn("us", F.unix_micros("timestamp")).collect()
    want, dropped = expected(rows)
    assert dropped and counted(Q.stream_late_drops(spark, root)) == want


def test_batches_and_restarts_change_nothing(spark, sf001, tmp_path):
    records = read_table(spark, sf001, "chat_stream")
    middle = records.agg(F.max("offset")).first()[0] // 2
    want, dropped = expected(records.withColumn("us", F.unix_micros("timestamp")).collect())
    for part in (records.where(F.col("offset") < middle), records.where(F.col("offset") >= middle)):
        for i in range(2):  # two files, one after the other, and a restart before the next two
            cut = part.agg(F.avg("offset")).first()[0]
            half = part.where(F.col("offset") < cut if i == 0 else F.col("offset") >= cut)
            half.repartition(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = src.file_stream(spark, f"{tmp_path}/in", src.CHAT_SCHEMA, files_per_trigger=1)
        got = late.count_with_drops(spark, stream, f"{tmp_path}/job", run_offsets=37)
    assert counted(got) == want
    rows = spark.read.parquet(f"{tmp_path}/job/dropped").collect()
    assert len(rows) == len(dropped) and {(r.partition, r.offset) for r in rows} == dropped


def test_windows_open_at_the_end_are_appended_once(spark, tmp_path):
    def run(messages):
        spark.createDataFrame(messages, "s long, text string").selectExpr(
            "'t' AS topic", "0 AS partition", "s AS offset", "timestamp_seconds(s) AS timestamp", "binary(NULL) AS key",
            "binary(text) AS value").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = Q.topic_word_count(spark, src.texts(src.record_stream(spark, f"{tmp_path}/in")), f"{tmp_path}/job").collect()
        return Counter({(int(r.window_start.timestamp()), r.word): r["count"] for r in got}), len(got)

    assert run([(0, "a b"), (7200, "a")]) == (Counter({(0, "a"): 1, (0, "b"): 1, (7200, "a"): 1}), 3)
    # the window at 7200 goes on after the restart, and then closes
    assert run([(7204, "a"), (20000, "c")]) == (Counter({(0, "a"): 1, (0, "b"): 1, (7200, "a"): 2, (20000, "c"): 1}), 4)
    assert run([(20001, "c")]) == (Counter({(0, "a"): 1, (0, "b"): 1, (7200, "a"): 2, (20000, "c"): 2}), 4)
