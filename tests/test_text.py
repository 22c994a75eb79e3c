"""Token and message queries against plain Python."""

from collections import Counter

import pytest

from affinis.plans import text as T
from affinis.sources.tables import read_table


def tokens(text):
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def messages(spark, folder):
    return read_table(spark, folder, "topic_messages").collect()


def test_split_rules(spark):
    from affinis.functions.text import space_tokens
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), (" x",), (None,)], "t string")
    got = [r[0] for r in df.select(space_tokens("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"], None]


def test_tokenize(spark, folder, messages):
    want = Counter()
    for m in messages:
        for i, tok in enumerate(tokens(bytes(m.value).decode("utf-8", errors="replace"))):
            want[(m.topic, m.partition, m.offset, i, tok)] += 1
    got = Counter(tuple(r) for r in T.tokenize(spark, folder).collect())
    assert got == want


def test_word_count_and_job(spark, folder, messages):
    want = Counter(t for m in messages for t in tokens(bytes(m.value).decode("utf-8", errors="replace")))
    got = {r.word: r["count"] for r in T.word_count(spark, folder).collect()}
    assert got == dict(want)
    ranked = T.word_count_job(spark, folder).collect()
    order = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert [(r.word, r["count"]) for r in sorted(ranked, key=lambda r: r.rank)] == order


def test_kafka_time_range(spark, folder, messages):
    start = T.AS_OF_MS - 3 * 86_400_000
    want = set()
    for p in {m.partition for m in messages if m.topic == "feed_click"}:
        rows = [m for m in messages if m.topic == "feed_click" and m.partition == p]
        hits = [m.offset for m in rows if m.timestamp.timestamp() * 1000 >= start]
        if hits:
            first = min(hits)
            want |= {(m.partition, m.offset, bytes(m.value).decode("utf-8", errors="replace"))
                     for m in rows if m.offset >= first}
    got = {tuple(r) for r in T.kafka_time_range(spark, folder).collect()}
    assert got == want
