import math

import numpy as np

from affinis.llm import top_k


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def collected(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_ties_shards_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = {i: rng.integers(-3, 4, 6).tolist() for i in range(120)}
    rows[7] = rows[8] = rows[9] = [0] * 6
    bad = [(500, None, 1), (501, [1, None], 1), (None, [9] * 6, 1)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows.items()] + [(3, rows[3], 9)] + bad,
                               "vec_id long, impacts array<long>, score int")
    queries = df.where("vec_id % 10 = 0")
    got = collected(top_k.top_k(queries, df, 5, shard_rows=40, query_rows=4))
    assert got == brute(rows, range(0, 120, 10), 5)
    assert top_k.top_k(queries.where("false"), df, 5).count() == 0
    assert top_k.top_k(queries, df.where("false"), 5).count() == 0
    assert len(collected(top_k.top_k(queries, df.where("vec_id < 3"), 5))[10]) == 3


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(64 * float(x)) for x in r.embedding] for r in rows
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    assert collected(top_k.nearest_embeddings(spark, sf001)) == brute(vectors, [i for i in vectors if i % 20 == 0], 20)
