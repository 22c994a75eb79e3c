"""Finding test-set passages in a corpus with a positional inverted index.

``build_index`` stores, for every block of texts, where each word of the test
set occurs (its postings). ``find_items`` then needs no text: for every run of
test words it takes the postings of the run's rarest word in the block, shifts
them by the word's offset in the run, and keeps the starts that the lists of the
other words confirm, rarest first. What is left are exact phrase matches. Texts
without one are found by the proximity of the run's words.

Both steps work on one block of texts at a time and shuffle nothing, so a
passage that many texts share costs no more than its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from affinis.llm.words import ALPHANUMERIC, words_of
from affinis.session import work_dir
from affinis.sources.tables import table_path

RUN_WORDS = 10
#: Every task holds the whole test set, so its text may have this many characters at most.
MAX_TEST_CHARS = 200_000_000
#: Words of text that share one block of the index.
BLOCK_WORDS = 1_500_000
#: Positions left free between two texts of a block, so that no run or neighbourhood spans them.
_GAP = 64


class TestRuns(NamedTuple):
    """Distinct runs of test words: indexes into ``terms``, -1 where a short run has ended."""

    __test__ = False
    terms: np.ndarray
    words: np.ndarray
    items: list[list]


def test_runs(items: DataFrame, size: int = RUN_WORDS) -> TestRuns:
    """All runs of ``size`` consecutive words of the items (item_id, text); a shorter item is one run."""
    items = items.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total > MAX_TEST_CHARS:
        raise ValueError(f"the test set has {total} characters; look for parts of {MAX_TEST_CHARS} at most")
    table = items.toArrow()
    runs: dict[tuple, set] = {}
    for words in words_of(table.column("text"), ALPHANUMERIC):
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            item = table.column("item_id")[words.row + i].as_py()
            for at in range(a, max(a + 1, b - size + 1) if b > a else a):
                runs.setdefault(tuple(words.hashes[at:min(at + size, b)].tolist()), set()).add(item)
    terms = np.array(sorted({w for run in runs for w in run}), np.uint64)
    table = np.full((len(runs), size), -1, np.int64)
    for row, run in enumerate(runs):
        table[row, :len(run)] = np.searchsorted(terms, np.array(run, np.uint64))
    return TestRuns(terms, table, [sorted(found, key=str) for found in runs.values()])


def build_index(docs: DataFrame, runs: TestRuns, folder: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Write postings of the test words in all texts to ``folder`` and return them, a row per block.

    ``keys`` and ``n_words`` describe the block's texts in order; ``ends`` cuts
    ``postings`` (int32 positions) into one ascending list per term. A null
    text has no words.
    """
    docs = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(docs.schema["key"].dataType)),
        T.StructField("n_words", T.ArrayType(T.LongType())),
        T.StructField("ends", T.BinaryType()), T.StructField("postings", T.BinaryType())])
    arrow, terms = to_arrow_schema(schema), docs.sparkSession.sparkContext.broadcast(runs.terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        keys, counts, found, positions, at = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            term, position = np.concatenate(found), np.concatenate(positions)
            order = np.argsort(term, kind="stable")
            ends = np.cumsum(np.bincount(term, minlength=len(known)), dtype=np.int64)
            values = [keys, counts, ends.tobytes(), position[order].astype(np.int32).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow)], schema=arrow)

        for batch in batches:
            ids = batch.column("key").to_pylist()
            for words in words_of(batch.column("text"), ALPHANUMERIC):
                own = np.diff(words.first)
                starts = at + np.cumsum(own + _GAP) - own - _GAP
                place = np.repeat(starts - words.first[:-1], own) + np.arange(len(words.hashes))
                term = np.searchsorted(known, words.hashes)
                hit = term < len(known)
                hit[hit] = known[term[hit]] == words.hashes[hit]
                found.append(term[hit].astype(np.int32))
                positions.append(place[hit])
                keys += ids[words.row:words.row + len(own)]
                counts += own.tolist()
                at += int((own + _GAP).sum())
                if at >= BLOCK_WORDS:
                    yield block()
                    keys, counts, found, positions, at = [], [], [], [], 0
        if keys:
            yield block()

    docs.mapInArrow(index, schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ascending, values)
    at[at == len(ascending)] = 0
    return ascending[at] == values


def _beside(places: np.ndarray, ascending: np.ndarray, near: int) -> np.ndarray:
    """The places that have one of the ``ascending`` positions at most ``near`` away."""
    closest = np.searchsorted(ascending, places - near)
    return places[(closest < len(ascending)) & (ascending[np.minimum(closest, len(ascending) - 1)] <= places + near)] \
        if len(ascending) else places[:0]


def match_runs(runs: np.ndarray, lists: list[np.ndarray], near: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(run, ascending start positions, ascending positions close by) for every run that occurs in a block.

    The positions close by are those of the run's rarest word that lie, with all
    its other words, within ``near`` words of a common centre. Which of the words
    is rarest in the block makes no difference to where such a place is found.
    """
    sizes = np.array([*map(len, lists), np.iinfo(np.int64).max])  # the last stands for "no word"
    for row in np.flatnonzero(sizes[runs].min(axis=1) > 0):
        terms = runs[row][runs[row] >= 0]
        rarest_first = np.argsort(sizes[terms], kind="stable")
        anchor = lists[terms[rarest_first[0]]]
        starts = anchor - rarest_first[0]
        for offset in rarest_first[1:]:
            if not len(starts):
                break
            starts = starts[_among(starts + offset, lists[terms[offset]])]
        others = [lists[term] for term in dict.fromkeys(terms[rarest_first].tolist())][1:]
        for other in others:
            if not len(anchor):
                break
            anchor = _beside(anchor, other, 2 * near)
        if len(anchor) and others:
            centres = np.unique(anchor[:, None] + np.arange(-near, near + 1))
            for other in others:
                centres = _beside(centres, other, near)
            anchor = _beside(anchor, centres, near)
        if len(starts) or len(anchor):
            yield row, starts, anchor


def find_items(index: DataFrame, runs: TestRuns, item_type: T.DataType, near: int = 2 * RUN_WORDS,
               id_col: str = "doc_id") -> DataFrame:
    """Per text: ``n_words``, ``hits`` (merged word ranges [start, end) of exact runs), ``items`` and ``near_items``.

    ``items`` are the ids of the test items with a run that occurs word by
    word; ``near_items`` those with a run whose words all occur within ``near``
    words of a common centre, while the text doesn't hold the run itself.
    """
    if 2 * near >= _GAP or runs.words.shape[1] >= _GAP:
        raise ValueError(f"runs, and neighbourhoods to both sides, must be under {_GAP} words")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField(id_col, index.schema["keys"].dataType.elementType), T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(span)), T.StructField("items", T.ArrayType(item_type)),
        T.StructField("near_items", T.ArrayType(item_type))])
    arrow, shared = to_arrow_schema(schema), index.sparkSession.sparkContext.broadcast(runs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, words, items = shared.value
        lengths = (words >= 0).sum(1)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_words"])
                first = np.cumsum(counts + _GAP) - counts - _GAP
                postings = np.frombuffer(row["postings"], np.int32).astype(np.int64)
                lists = np.split(postings, np.frombuffer(row["ends"], np.int64)[:-1]) if len(terms) else []
                covered: dict[int, list] = {}
                exact: dict[int, set] = {}
                close: dict[int, set] = {}
                for run, starts, around in match_runs(words, lists, near) if len(terms) else ():
                    texts = np.searchsorted(first, starts, "right") - 1
                    for text, start in zip(texts.tolist(), starts.tolist()):
                        exact.setdefault(text, set()).update(items[run])
                        covered.setdefault(text, []).append((start - int(first[text]), int(lengths[run])))
                    for text in np.setdiff1d(np.searchsorted(first, around, "right") - 1, texts).tolist():
                        close.setdefault(text, set()).update(items[run])
                hits = [_merged(covered[i]) if i in covered else [] for i in range(len(counts))]
                columns = [row["keys"], row["n_words"], hits,
                           *([sorted(d.get(i, ()), key=str) for i in range(len(counts))] for d in (exact, close))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return index.mapInArrow(search, schema)


def _merged(runs: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, length in sorted(runs):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], start + length)
        else:
            out.append({"start": start, "end": start + length})
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_items`` for documents (doc_id, text) and a benchmark (item_id, text)."""
    runs = test_runs(benchmark)
    index = build_index(docs, runs, work_dir(docs.sparkSession, "test-word-postings"))
    return find_items(index, runs, benchmark.schema["item_id"].dataType)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    found = find_contamination(*(spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark")))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
