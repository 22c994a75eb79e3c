"""Hard negatives for contrastive training: unlike items that score nearly as high as like ones.

Scores are exact integer inner products. One multiplication scores several
candidates: their components, made non-negative, are packed into separate
fields of one wide integer, so that multiplying it by an anchor's component
multiplies every field. Summed over all components, each field holds one inner
product; taking off what made the components non-negative gives the score. A
double holds integers of 53 bits exactly, so small components are packed into
doubles and larger ones, by the same steps, into Python's integers.

Anchors meet candidates block by block, twice: first those of their own label,
to find each anchor's positives, then all others, to find the negatives within
the range of scores that each positive sets.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

#: Anchors, and candidates, that meet in a task. Equal sizes need the fewest copies.
BLOCK_ROWS = 16384
#: Anchors and candidates that are scored at a time.
STEP_ANCHORS, STEP_ROWS = 256, 2048
#: Bits of the integers that a double holds exactly.
_DOUBLE_BITS = 53
_NUMBERS = np.iinfo(np.int64)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates, two matrices of 64-bit integers with a row for each."""
    size = anchors.shape[1]
    if not (len(anchors) and len(candidates) and size):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low, least = int(anchors.min()), int(candidates.min())
    width = (size * (int(anchors.max()) - low) * (int(candidates.max()) - least)).bit_length() or 1
    fields, kind = _DOUBLE_BITS // width, np.float64
    if not fields:
        fields, kind = 4, object
    exact = np.int64 if kind is np.float64 else object
    anchors, candidates = anchors.astype(exact) - low, candidates.astype(exact) - least
    rows = -(-len(candidates) // fields)
    packed = np.zeros((rows, size), exact)
    for field in range(fields):
        part = candidates[field * rows:(field + 1) * rows]
        packed[:len(part)] += part << width * field
    products = (anchors.astype(kind) @ packed.astype(kind).T).astype(exact)
    scores = np.concatenate([products >> width * field & (1 << width) - 1 for field in range(fields)], axis=1)
    added = low * candidates.sum(1) + (least * anchors.sum(1))[:, None] + low * least * size
    return (scores[:, :len(candidates)] + added).astype(np.int64)


def _best(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each group, group by group: higher score, then smaller id."""
    order = np.lexsort((ids, ~scores, group))
    starts = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - starts < k]


def _search(anchors: np.ndarray, candidates: np.ndarray, ids: np.ndarray, allowed, ranges: np.ndarray, k: int):
    """The k best allowed candidates of every range of every anchor.

    ``ids`` ascend. ``ranges`` holds the lowest and the highest score of each
    range (anchor, range, 2). Returns anchor, range, candidate id and score.
    """
    n_ranges = ranges.shape[1]
    found = (np.zeros(0, np.int64),) * 3
    for at in range(0, len(candidates), STEP_ROWS):
        own = slice(at, at + STEP_ROWS)
        scores = packed_scores(anchors, candidates[own])
        least, most = ranges[..., 0].min(1), ranges[..., 1].max(1)
        a, c = np.nonzero(allowed(own) & (scores >= least[:, None]) & (scores <= most[:, None]))
        score, vec_id = scores[a, c], ids[own][c]
        for r in range(n_ranges):
            fits = (score >= ranges[a, r, 0]) & (score <= ranges[a, r, 1])
            found = tuple(map(np.concatenate, zip(found, (a[fits] * n_ranges + r, vec_id[fits], score[fits]))))
        keep = _best(*found, k)
        found = tuple(column[keep] for column in found)
        group, starts, counts = np.unique(found[0], return_index=True, return_counts=True)
        full = counts == k  # what comes later has larger ids, so it must score higher than the k-th
        last = found[2][starts[full] + k - 1]
        a, r = np.divmod(group[full], n_ranges)
        ranges[a, r, 0] = np.maximum(ranges[a, r, 0], np.where(last < _NUMBERS.max, last + 1, last))
    return *np.divmod(found[0], n_ranges), *found[1:]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _searcher(k: int, same_label: bool):
    names = ["anchor_id", "range_id", "range_score", "vec_id", "score"]

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = [pa.table([pa.array([], pa.int64())] * len(names), names=names)]
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id")
            width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (asked, held))
            candidates, ids = _matrix(held.column("vector"), width), held.column("vec_id").to_numpy()
            labels = held.column("label").to_numpy()
            for at in range(0, asked.num_rows, STEP_ANCHORS):
                step = asked.slice(at, STEP_ANCHORS)
                own, own_label = step.column("vec_id").to_numpy(), step.column("label").to_numpy()
                given = step.column("ranges").to_pylist()
                ranges = np.full((len(given), max(map(len, given)), 2), [_NUMBERS.max, _NUMBERS.min])  # unused ones are empty
                for i, own_ranges in enumerate(given):
                    ranges[i, :len(own_ranges)] = [(x["lowest"], x["highest"]) for x in own_ranges]

                def allowed(part: slice) -> np.ndarray:
                    return ((own_label[:, None] == labels[part]) == same_label) & (own[:, None] != ids[part])

                a, r, vec_ids, scores = _search(_matrix(step.column("vector"), width), candidates, ids, allowed,
                                                ranges, k)
                chosen = [given[i][j] for i, j in zip(a.tolist(), r.tolist())]
                parts.append(pa.table([own[a], pa.array([x["id"] for x in chosen], pa.int64()),
                                       pa.array([x["highest"] for x in chosen], pa.int64()), vec_ids, scores], names=names))
        return pa.concat_tables(parts)
    return run


def hard_negatives(items: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    ``items`` has ``vec_id`` (long), ``label`` and ``vector`` (array of long);
    ``anchors`` holds the ``vec_id`` of some of them. An anchor's positives are
    its ``positives`` highest-scoring other items of the same label. For each of
    them, its negatives are the ``negatives`` highest-scoring items of other
    labels that score from ``least_percent`` % of the positive's score up to all
    of it. Ties go to the smaller vec_id, and there may be fewer of either.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null id, label, vector or component take no
    part. Of rows that share an id, the one with the smallest label and vector
    counts. Shorter vectors end in zeros. Scores must fit into 64 bits. Other
    columns play no part.
    """
    whole = "vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)"
    items = items.where(whole).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_own")) \
        .select("vec_id", "_own.label", "_own.vector")
    asked = items.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    shards, blocks = (max(1, ceil(t.count() / BLOCK_ROWS)) for t in (items, asked))

    def search(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best of each of the anchors' ``ranges``, with their ``rank``."""
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
        keys = ["shard", "block"] + ["label"] * same_label
        left = asked.withColumn("block", dealt(blocks, 1)).withColumn("shard", every(shards))
        right = items.select(*[F.col(c).alias(c) for c in items.columns])  # to tell its columns from the left's
        right = right.withColumn("shard", dealt(shards, 2)).withColumn("block", every(blocks))
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            _searcher(k, same_label), "anchor_id long, range_id long, range_score long, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(int(_NUMBERS.min)).alias("lowest"),
                                  F.lit(int(_NUMBERS.max)).alias("highest")))
    alike = search(asked.withColumn("ranges", everything), positives, same_label=True)
    # A negative's score times 100 is at least the positive's times least_percent: division rounds up.
    scaled = F.col("score").cast("decimal(20,0)") * least_percent
    lowest = F.ceil(scaled / 100).cast("long")
    ranges = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("vec_id").alias("id"), lowest.alias("lowest"), F.col("score").alias("highest"))).alias("ranges"))
    return search(asked.join(ranges, "vec_id"), negatives, same_label=False).select(
        "anchor_id", F.col("range_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("range_score").alias("positive_score"), F.col("score").alias("negative_score"))
