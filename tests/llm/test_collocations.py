import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from affinis.llm import collocations as co


def brute(rows, min_count, longest=5, most=2000):
    """rows: (lang, text) pairs."""
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)}
    return out


@pytest.mark.parametrize("shard_words", [300, 10 ** 7])
def test_odd_texts_against_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(co, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(co, "FILTER_BITS", 10)  # so few bits that many phrases share them
    texts = ["New York City is big. new  york\tcity!", "a a a a a a, a a", "the cat sat on the mat\nthe cat sat", "x\x1cy É é É é",
             "", None, ".,;", "漢字 漢字 漢字。漢字", "state of the art; state of the art"]
    rows = [(lang, t) for lang in ("en", None, "de", "und") for i, t in enumerate(texts) for _ in range(i % 4 + 2)]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "lang string, text string, n long, phrase string")
    for count, longest, most in ((3, 5, 2000), (6, 3, 4)):
        got = {tuple(r) for r in co.collocations(docs.repartition(5), count, longest, most).collect()}
        assert got == brute(rows, count, longest, most)
    assert co.collocations(docs.where("false")).count() == 0
    assert co.collocations(docs.where("text = ''")).count() == 0


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(r) for r in co.document_collocations(spark, sf001).collect()} == brute(rows, 100)


def test_rare_phrases_are_no_candidates_however_many_tasks_there_are(spark):
    # Made-up words: each text has phrases of its own, and one that all share.
    docs = spark.createDataFrame([("en", f"a{i} b{i} c{i} d{i}. one two three") for i in range(2000)], "lang string, text string")
    pairs = co._counter_map(docs.repartition(50), range(1, 3), {}, 100, 20)
    longer = co._counter_map(docs.repartition(50), range(3, 6), {1: pairs, 2: pairs}, 100, 20)
    count = lambda bit_map: sum(int(x).bit_count() for x in bit_map)
    assert (count(pairs), count(longer)) == (5, 1)


def test_a_task_passes_each_phrase_on_once():
    totals = co.Totals()
    for keys in ([5, 3, 5], [], [9, 3, 0], [0, 2 ** 64 - 1]):
        totals.add(np.array(keys, np.uint64), lambda i: str(keys[i]))
    rows = [row for batch in co._rows({"en": totals}) for row in batch.to_pylist()]
    assert sorted((r["phrase"], r["n"]) for r in rows) == [("0", 2), (str(2 ** 64 - 1), 1), ("3", 2), ("5", 2), ("9", 1)]
