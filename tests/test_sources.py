"""Text sources, record delimiters, the SQL Wilson function and line streams."""

import os
import re
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from affinis.functions.scoring import register_sql_functions
from affinis.sources.feed import feed_events, parse_feed, parse_feed_strict
from affinis.sources.items import parse_items
from affinis.streaming import counts as ct
from affinis.streaming import runner
from affinis.streaming import sources as src


def _write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(content)


def test_wilson_sql_function(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT wilson(10D, 5D) AS a, wilson(1D, 1D) AS b, wilson(4D, 0D) AS c").first()
    assert abs(got.a - 0.236593090512564) < 1e-15 and abs(got.b - 0.20654931437723742) < 1e-15 and got.c == 0.0


def test_line_stream_running_count(spark):
    root = tempfile.mkdtemp(prefix="affinis-lines-")
    _write(f"{root}/in", "a.txt", "x y x\n\n  \n")
    _write(f"{root}/in", "b.txt", "y  z\n")
    lines = src.line_stream(spark, f"{root}/in", files_per_trigger=1).withColumnRenamed("value", "text")
    runner.run(ct.running_counts(lines), f"{root}/ckpt", mode="complete",
               batch_fn=runner.batch_folder_writer(f"{root}/out"))
    got = {r.word: r["count"] for r in runner.last_snapshot(spark, f"{root}/out", "word string, count long").collect()}
    assert got == {"x": 2, "y": 2, "": 2, "z": 1}


def test_kafka_options():
    from affinis.sources.kafka import kafka_options, time_range_options
    assert kafka_options("h:9092", ["a", "b"], startingOffsets="earliest") == {
        "kafka.bootstrap.servers": "h:9092", "subscribe": "a,b", "startingOffsets": "earliest"}
    assert time_range_options("h:9092", "feed_click", 1711929600000, 3) == {
        "kafka.bootstrap.servers": "h:9092", "subscribe": "feed_click",
        "startingTimestamp": str(1711929600000 - 3 * 86_400_000),
        "startingOffsetsByTimestampStrategy": "latest", "endingOffsets": "latest"}


def test_feed_lines_must_be_one_object_with_string_ids(spark):
    good = '{"deviceId":"a","newsid":"b","ts":"12"}'
    lines = [good, good + " \r", good + " zzz", good + good, good + "," + good, good + "]", "[1]", "", "null", good[:-1],
             '{"deviceId":5,"newsid":"b","ts":"12"}', '{"deviceId":"a","newsid":{"q":1},"ts":"12"}',
             '{"deviceId":"a\tb","newsid":"b","ts":"12"}']
    feed = spark.createDataFrame([("20240301", "click", x) for x in lines], "log_day string, kind string, line string")
    parsed = parse_feed(feed).collect()
    assert [r.line for r in parsed if r.corrupt is None] == [lines[i] for i in (0, 1, 10, 11)]
    assert [(r.device_id, r.news_id) for r in parsed if r.corrupt is None] == [("a", "b")] * 2 + [(None, "b"), ("a", None)]
    assert feed_events(feed).count() == 2
    clean = feed.where(F.col("line").isin(lines[:2]))
    assert [(r.device_id, r.news_id, r.ts) for r in parse_feed_strict(clean).collect()] == [("a", "b", "12")] * 2
    for line in lines[2:9]:
        with pytest.raises(Exception, match="malformed feed line"):
            parse_feed_strict(feed.where(F.col("line") == line)).count()


def test_item_fields_of_the_wrong_type_are_null(spark):
    lines = ['{"id":"1","from":7,"tag":["x"]}', '{"id":5,"from":"p","tag":"x","category":["c"]}', '{"id":"1"} x']
    rows = parse_items(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.id, r["from"], r.tag, r.corrupt) for r in rows] == \
        [("1", None, ["x"], None), (None, "p", None, None), (None, None, None, lines[2])]


def test_only_whole_json_objects_pass(spark):
    """Lines made up to look like an object, or like the reader's own way of finding a line's end."""
    good = ['{"deviceId":"a","newsid":"b","ts":"1"}', '{}', ' {"deviceId":"it\'s"} \r']
    bad = ["{'deviceId':'a'}", '{"deviceId":"a"},{"_end":1}] zzz', '{"deviceId":"a"} {}', '[{"deviceId":"a"}]', '"a"', "", "{"]
    df = spark.createDataFrame([("20240301", "click", line) for line in good + bad], "log_day string, kind string, line string")
    rows = parse_feed(df).collect()
    assert [r.line for r in rows if r.corrupt is None] == good and [r.corrupt for r in rows if r.corrupt is not None] == bad
