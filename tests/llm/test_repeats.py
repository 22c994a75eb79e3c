import numpy as np
import pyarrow as pa

from affinis.llm import repeats


def sentences(rng, n):
    """Made-up sentences, all different."""
    return [" ".join(f"w{rng.integers(10 ** 6)}" for _ in range(rng.integers(8, 14))) + "." for _ in range(n)]


def test_cuts_cover_whole_words_and_fit_the_text():
    text = "a b c d e f g h\nü ü ü ü ü ü ü ü ü \n\n x"
    cut = [(p.start.tolist(), p.end.tolist(), p.n_words.tolist())
           for p in repeats.paragraphs(pa.array([None, "", text, "one two"]))]
    assert cut == [([0, 16], [16, 46], [8, 9])] and text.encode()[16:46].decode() == "ü ü ü ü ü ü ü ü ü \n\n "[:21]


def test_finds_passages_in_lines_and_within_them(spark):
    rng = np.random.default_rng(2)
    passage = sentences(rng, 8)
    near = " ".join(passage).split()
    near[30] = "changed"
    rows = [(i, " ".join(sentences(rng, 12))) for i in range(20)]
    rows += [(20, rows[0][1][:300] + "q q q " + " ".join(passage) + " r r r"), (21, "x\n" + " ".join(passage) + "\ny"),
             (22, "z z " + " ".join(near)), (23, None), (24, ""), (25, "short")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, id int, start int")
    found = repeats.repeated_paragraphs(docs).collect()
    assert {20, 21, 22} <= {r.doc_id for r in found} <= {0, 20, 21, 22}
    assert {r.doc_id for r in found if not r.removed} <= {0, 20, 21}
    left = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    before = dict(rows)
    assert set(left) == set(before) and left[25].start == 0
    assert all(left[i].text == before[i] for i in before if i not in (20, 21, 22))
    assert len(left[21].text) < len(before[21]) * 0.7 and left[21].text.startswith("x\n")


def test_a_text_of_repeats_only_goes_and_empty_tables_stay_empty(spark):
    line = "this is a line of ten words that repeats itself"
    docs = spark.createDataFrame([(2, line), (1, line + "\n" + line), (3, "other")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in repeats.remove_repeats(docs).collect()} == {(1, line + "\n"), (3, "other")}
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_whole_table_agrees_with_plain_paragraph_counts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").toArrow()
    seen = {}
    for p in repeats.paragraphs(table["text"].combine_chunks()):
        for text, start, name in zip(p.text.tolist(), p.start.tolist(), p.id.tolist()):
            seen.setdefault(name, []).append((table["doc_id"][text].as_py(), start))
    exact = {place for places in seen.values() if len(places) > 1 for place in places}
    found = {(r.doc_id, r.start) for r in repeats.repeated_passages(spark, sf001).collect()}
    assert exact <= found and len(found) < 1.3 * len(exact)


def test_finds_long_passages_without_whole_paragraphs(spark):
    rng = np.random.default_rng(3)
    some = lambda n: [f"w{rng.integers(10 ** 6)}" for _ in range(n)]  # made-up words
    lines = lambda words: "\n".join(" ".join(words[i:i + 4]) for i in range(0, len(words), 4))
    prose, verse, wave = some(50), some(60), some(1) * 200
    rows = [(1, " ".join(some(30) + prose + some(30))), (2, " ".join(some(9) + prose + some(70))),
            (3, lines(some(8) + verse)), (4, lines(some(12) + verse + some(20))), (5, lines(wave)), (6, " ".join(some(49) * 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_words, r.first_in, r.removed) for r in repeats.repeated_paragraphs(docs).collect()}
    assert found == {(1, 50, 1, False), (2, 50, 1, True), (3, 60, 3, False), (4, 60, 3, True),
                     (5, 50, 5, False), (5, 150, 5, True)}
    left, before = {r.doc_id: r.text.split() for r in repeats.remove_repeats(docs).collect()}, dict(rows)
    assert left[2] == before[2].split()[:9] + before[2].split()[59:]
    assert left[4] == before[4].split()[:12] + before[4].split()[72:]
    assert left[5] == wave[:50] and all(left[i] == before[i].split() for i in (1, 3, 6))


def test_finds_every_repeated_run_of_texts_with_edits(spark):
    rng = np.random.default_rng(4)
    some = lambda n: [f"w{rng.integers(10 ** 6)}" for _ in range(n)]  # made-up words
    base, texts = some(400), []
    for _ in range(30):
        begin = rng.integers(0, 200)
        words = some(rng.integers(0, 5)) + base[begin:begin + rng.integers(60, 400)] + some(rng.integers(0, 5))
        for at in rng.integers(0, len(words), rng.integers(0, 4)):
            words[at:at + rng.integers(0, 2)] = some(1)
        texts.append(words)
    texts += [texts[0] + some(3) + texts[0], texts[1], (some(7) * 30)]
    first, expected = {}, {}
    for i, words in enumerate(texts):
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            key, start = first.setdefault(run, (i, at))
            if key != i or at - start >= 50:
                expected.setdefault(i, set()).update(range(at, at + 50))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "key long, text string")
    found = {}
    for r in repeats.repeated_runs(docs).where("removed").collect():
        text = " ".join(texts[r.key])
        begin = text[:r.start].count(" ")
        n = len(text[r.start:r.end].split())
        assert n == r.n_words
        found.setdefault(r.key, set()).update(range(begin, begin + n))
    assert found == expected
