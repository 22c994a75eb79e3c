import re
from pathlib import Path

import numpy as np
import pytest

from affinis.llm import near_copies, similar
from affinis.session import checkpoint_root


def brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[a:a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_shingle = {}
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    for i in sets:
        for j in {j for x in sets[i] for j in by_shingle[x] if j > i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def result(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = result(near_copies.linked_documents(spark, sf001))
    assert got == brute(rows, 4, 85) and len({c for _, c in got.values()}) < len(rows)


@pytest.mark.parametrize("group_sets", [similar.GROUP_SETS, 7])
def test_chains_odd_rows_and_split_groups(spark, monkeypatch, group_sets):
    monkeypatch.setattr(similar.links, "__defaults__", (group_sets,))
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "ONE"), (5, "one two"), (6, "One\ttwo")]
    for i in range(10, 60):  # a chain: each text replaces one more word of its neighbour's
        base = list(base)
        base[rng.integers(80)] = f"x{i}"
        rows.append((i, " ".join(base)))
    rows += [(100 + i, " ".join(f"y{rng.integers(9)}" for _ in range(60))) for i in range(10)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, key int, id int")
    assert result(near_copies.near_copies(docs, 4, 85)) == brute(rows, 4, 85)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e f g")] * 3, "doc_id long, text string")
    assert [tuple(r) for r in near_copies.near_copies(docs).collect()] == [(7, 3, 7)] * 3
    assert near_copies.near_copies(docs.where("false")).count() == 0


def test_spent_tables_are_removed(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f g h i j k l m n o p q r s t u v w x y z {i}") for i in range(9)], "doc_id long, text string")
    folder = Path(checkpoint_root(spark), "affinis-work")
    before = set(folder.glob("*"))
    assert {r.component_id for r in near_copies.near_copies(docs).collect()} == {0}
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before}
    assert "text-sketches" in left and not left & {"text-shingles", "shared-keys", "shared-groups"}


def test_bound_never_drops_a_similar_pair():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 300), dtype=np.uint64)) for _ in range(200)]
    tree = similar.CountTree(sets)
    for i in range(0, 200, 10):
        assert {j for j in range(200) if similar.similar(sets[i], sets[j], 50)} <= set(tree.search(i, 50).tolist())


def test_sets_that_share_a_key_but_are_not_similar_meet_in_bounded_blocks(spark):
    groups = spark.range(2000).selectExpr("1L AS key", "id", "20 AS parts", "int(id % 20) AS part")
    tied = spark.range(50).selectExpr("id", "0L AS component")
    together = {}
    for r in similar.meetings(groups, tied, 100).collect():
        together.setdefault((r.part, r.block), set()).add(r.id)
    assert max(map(len, together.values())) < 300
    met = {i: set() for i in range(2000)}
    for ids in together.values():
        for i in ids:
            met[i] |= ids
    assert all(len(met[i]) == 2000 for i in range(50, 2000))
