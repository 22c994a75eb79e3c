import hashlib
import re

from pyspark.sql import functions as F

from affinis.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    runs = {}
    for i, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            runs.setdefault(tuple(w[at:at + 10]), set()).add(i)
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(r) for r in runs}:
            for at in range(len(w) - size + 1):
                own = runs.get(tuple(w[at:at + size]))
                if own:
                    found |= own
                    hit |= set(range(at, at + size))
        ids = ",".join(sorted(map(str, found)))
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def test_whole_table(spark, sf001):
    docs, items = ([(r[0], r.text) for r in spark.read.parquet(f"{sf001}/{t}.parquet").collect()]
                   for t in ("documents", "benchmark"))
    got = {r[0]: tuple(r)[1:6] for r in d.contaminated_documents(spark, sf001).collect()}
    assert got == brute(docs, items) and any(r[4] for r in got.values())


def test_odd_rows_repeats_and_proximity(spark, monkeypatch):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, ten), (10, "Short one"), (2, None), (3, "..."), (4, "a a a a a a a a a a"), (5, ten.upper() + " eleven")]
    texts = [(0, None), (1, ""), (2, f"x {ten}"), (3, "eleven short"), (4, "one " + "a " * 25), (5, "ten nine " + ten[:-9]),
             (6, f"{ten} {ten} eleven"), (7, "short-ONE!"), (8, "b " * 3000 + ten)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in d.find_contamination(docs, bench).collect()}
    want = brute(texts, items)
    assert {i: (r.n_words, sum(s.end - s.start for s in r.hits), len(r["items"])) for i, r in found.items()} == \
        {i: w[:3] for i, w in want.items()}
    alone = d.find_contamination(docs.where("doc_id = 5"), bench).first()
    assert alone["items"] == [] and alone.near_items == [1, 5]
    assert d.find_contamination(docs.where("false"), bench).count() == 0
    assert {len(r["items"]) for r in d.find_contamination(docs, bench.where("false")).collect()} == {0}


def test_proximity_does_not_depend_on_the_neighbours(spark):
    ten = "one two three four five six seven eight nine ten"
    inserted = ten.replace("five", "five and then")
    # Made up: the rarest word of the run is "one" beside the first neighbours and "ten" beside the last.
    spread = "one " + "x " * 12 + "two three four five six seven eight nine " + "x " * 12 + "ten"
    texts = [(0, inserted), (1, spread), (2, ten), (3, "ten " * 9), (4, "one " * 20), (5, "x " * 90 + "one two three four five"),
             (6, "six seven eight nine ten")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, ten)], "item_id long, text string")
    near = lambda rows: {r.doc_id: r.near_items for r in d.find_contamination(rows, bench).collect()}
    together = near(docs)
    assert together == {0: [1], 1: [1], 2: [], 3: [], 4: [], 5: [], 6: []}
    assert all(near(docs.where(F.col("doc_id").isin(i, other)))[i] == together[i] for i, other in ((0, 0), (1, 3), (1, 4)))
