"""Exact top-k inner-product search with MaxScore.

Vectors are lists of integer impacts, one per term (component). For a query, a
term's bound is the most that any vector of a shard can gain from it. The terms
with the smallest bounds, whose sum stays below the score that the query's k-th
best has so far, are non-essential: alone they can't lift a vector into the
results. Essential postings are traversed for all vectors; the others are
probed only for vectors that can still reach the k-th score.

Queries and vectors meet block by block: a task holds one block of queries and
one shard of vectors, and the best of all shards are merged at the end.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from affinis.sources.tables import table_path

SHARD_ROWS = 16384
QUERY_ROWS = 2048
#: Vectors scored at once.
_STEP = 2048
#: Part of the k-th score that non-essential bounds may add up to. Any value under 1 is exact; a smaller one probes less.
_SLACK = 0.25


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each query: higher score, then smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, vector ids and scores of each query's k best vectors with another id."""
    bounds = np.maximum(queries * vectors.max(0), queries * vectors.min(0))
    by_bound = np.argsort(bounds, axis=1)
    summed = np.cumsum(np.take_along_axis(bounds, by_bound, 1), axis=1)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(vectors), _STEP):
        part, part_ids = vectors[at:at + _STEP], ids[at:at + _STEP]
        spare = np.where(summed <= _SLACK * least[:, None], True, False)
        spare = np.logical_and.accumulate(spare, axis=1)
        essential = np.ones(queries.shape, bool)
        np.put_along_axis(essential, by_bound, ~spare, 1)
        rest = (bounds * ~essential).sum(1)
        partial = (queries * essential) @ part.T
        q, v = np.nonzero((partial + rest[:, None] >= least[:, None]) & (query_ids[:, None] != part_ids))
        scores = partial[q, v]
        others = queries * ~essential
        for i in range(0, len(q), 65536):
            own = slice(i, i + 65536)
            scores[own] += np.einsum("ij,ij->i", others[q[own]], part[v[own]])
        found = tuple(map(np.concatenate, zip(found, (q, part_ids[v], scores))))
        keep = _best(*found, k)
        found = tuple(a[keep] for a in found)
        counts = np.bincount(found[0], minlength=len(queries))
        full = counts == k
        least[full] = found[2][np.cumsum(counts)[full] - 1]
    return found


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    column = table.column("impacts").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def top_k(queries: DataFrame, vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``impacts`` (array of long, all values and
    scores below 2**53). Ties go to the smaller vec_id; a query's own id is no
    candidate. Rows with a null id, null impacts or a null in them take no part,
    repeated rows count once, shorter vectors end in zeros.
    """
    whole = "vec_id is not null and impacts is not null and forall(impacts, x -> x is not null)"
    queries, vectors = (t.select("vec_id", "impacts").where(whole).distinct() for t in (queries, vectors))
    shards, blocks = max(1, ceil(vectors.count() / shard_rows)), max(1, ceil(queries.count() / query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    left = queries.withColumn("block", dealt(blocks, 1)).withColumn("shard", every(shards))
    right = vectors.withColumn("shard", dealt(shards, 2)).withColumn("block", every(blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        width = max(int(np.diff(t.column("impacts").combine_chunks().offsets.to_numpy()).max()) for t in (asked, held))
        query_ids = asked.column("vec_id").to_numpy()
        q, ids, scores = max_score(_matrix(asked, width), query_ids, _matrix(held, width),
                                   held.column("vec_id").to_numpy(), k)
        return pa.table([query_ids[q], ids, scores.astype(np.int64)], names=names)

    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``impacts``: floor(scale * component); vectors with null or non-finite components are left out."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    return embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("impacts"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest-scoring other embeddings of every 20th one, over the whole table."""
    vectors = quantised(spark.read.parquet(table_path(sf_dir, "embeddings")))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
