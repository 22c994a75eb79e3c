import numpy as np
import pytest

from affinis.llm import hard_negatives as hn


def brute(items, anchors, n_positives=5, n_negatives=5, percent=80):
    """items: vec_id -> (label, vector)."""
    out = set()
    for a in anchors:
        label, vector = items[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in items.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:n_positives]:
            fits = [(n, -t) for t, n, own in scored if own != label and percent * -s <= 100 * -t <= 100 * -s]
            out |= {(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(fits[:n_negatives], 1)}
    return out


@pytest.mark.parametrize("low, high, size", [(-3, 4, 5), (0, 1, 3), (-256, 256, 64), (5, 9, 2), (-2 ** 29, 2 ** 29, 7)])
def test_packed_scores_are_exact(low, high, size):
    rng = np.random.default_rng(size)
    a, c = rng.integers(low, high, (9, size)), rng.integers(low, high, (14, size))
    assert hn.packed_scores(a, c).tolist() == (a @ c.T).tolist()
    assert hn.packed_scores(a, c[:0]).shape == (9, 0)


def test_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(4)
    items = {i: ("abc"[int(rng.integers(3))], rng.integers(-3, 4, 6).tolist()) for i in range(200)}
    items |= {i: ("a" if i % 2 else "b", [2, 1, 0, 0, 0, 1]) for i in range(200, 280)}  # copies that tie
    items[9] = ("alone", [1] * 6)
    odd = [(None, "a", [1] * 6, 0), (900, None, [1] * 6, 0), (901, "a", None, 0), (902, "a", [1, None], 0),
           (3, *items[3], 5), (5, "zzz", [9] * 6, 0)]
    rows = spark.createDataFrame([(i, *v, 0) for i, v in items.items()] + odd,
                                 "vec_id long, label string, vector array<long>, score int")
    anchors = rows.where("vec_id % 3 = 0")
    got = hn.hard_negatives(rows, anchors).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute(items, range(0, 280, 3))
    assert hn.hard_negatives(rows.where("false"), anchors).count() == 0
    assert hn.hard_negatives(rows, anchors.where("false")).count() == 0
    few = {tuple(r) for r in hn.hard_negatives(rows, anchors, 2, 3, 50).collect()}
    assert few == brute(items, range(0, 280, 3), 2, 3, 50)
