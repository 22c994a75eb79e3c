"""Phrases whose words occur together more often than chance would have it.

Counting every phrase of a corpus would shuffle several times its size. So first
each task adds up its phrases in an array of counters, which phrases share by
their hashes. The arrays are of a fixed size, whatever the number of different
phrases, and are added up too. A counter bounds the total of each of its phrases
from above, so only phrases whose counter reaches the wanted support are
candidates. This is done for words and pairs, and then for longer phrases all
of whose pairs are candidates. A last pass counts the candidates exactly.

Infrequent phrases that share a counter with others may be counted along,
exactly as well, and fall out by their counts, so fuller counters cost time and
space, not correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from affinis.llm.words import mix, runs, words_of
from affinis.session import work_dir
from affinis.sources.sinks import stage
from affinis.sources.tables import table_path

#: Words of a task, if there are enough tasks for all cores. Each task sends an array of counters.
SHARD_WORDS = 48_000_000
#: Words for which another core is worth such an array.
_LEAST_WORDS = 4_000_000
#: Bytes of text that are looked at together; a longer text stays whole.
STEP_BYTES = 8_000_000
#: There are two to this power of counters at most; small corpora take one for about eight words.
FILTER_BITS = 27
#: Phrases that a task adds up before it passes them on.
HELD_PHRASES = 1_000_000
#: Counters, or phrases, that are sent together.
_BLOCK = 1 << 16
_STEP = 1 << 18

_BYTES = np.arange(256)
#: Marks and line ends, which no phrase crosses.
BREAKS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
WORD_BYTES = ~BREAKS & (_BYTES != 0x20) & (_BYTES != 0x09)


class Corpus:
    """The words of texts in one language, as arrays; ``start`` and ``end`` are places in ``data``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        parts, last = [], 0
        for words in words_of(texts, WORD_BYTES, BREAKS):
            shift = np.repeat(offsets[words.row:words.row + len(words.first) - 1], np.diff(words.first))
            parts.append((words.hashes, words.section + last, words.start + shift, words.end + shift))
            last += int(words.section[-1]) + 1 if len(words.section) else 0
        self.data = memoryview(texts.buffers()[2] or b"")
        parts = parts or [(np.zeros(0, np.uint64),) * 4]
        self.hashes, self.section, self.start, self.end = map(np.concatenate, zip(*parts))

    def phrase(self, first: int, size: int) -> str:
        """The words from ``first`` on, in lower case (A-Z) and joined by single spaces."""
        return b" ".join(bytes(self.data[self.start[first]:self.end[first + size - 1]]).lower().split()).decode()


def _phrases(hashes: np.ndarray, section: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, and whether the run lies within one section."""
    keys = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for at in range(0, len(keys), _STEP):  # step by step, as hashing takes several times the space
        keys[at:at + _STEP] = mix(runs(hashes[at:at + _STEP + size - 1], size) ^ np.uint64(seed))
    return keys, section[:len(keys)] == section[size - 1:]


def _is_set(bit_map: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(65 - (64 * len(bit_map)).bit_length())  # the map has 2 ** n bits
    return bit_map[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _candidates(lang: str, corpus: Corpus, longest: int, maps: dict[int, np.ndarray]) -> Iterator[tuple]:
    """Size, keys and places of all phrases that may be frequent by the ``maps`` of their own and smaller sizes."""
    may = np.ones(len(corpus.hashes) + 1, bool)  # positions where a phrase of one word less may be frequent
    for size in range(1, longest + 1):
        keys, whole = _phrases(corpus.hashes, corpus.section, size, crc32(lang.encode()))
        place = np.flatnonzero(whole & may[:len(keys)] & may[1:len(keys) + 1])
        if size in maps:
            place = place[_is_set(maps[size], keys[place])]
        yield size, keys[place], place
        may = np.zeros(len(keys), bool)
        may[place] = True


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Corpus]]:
    """Language and words of the texts of a batch, a few megabytes at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        steps = np.cumsum(sizes, dtype=np.int64) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(steps)]
        for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            for lang in pc.unique(part.column("lang")).to_pylist():
                yield lang, Corpus(part.filter(pc.equal(part.column("lang"), lang)).column("text"))


def _counter_map(docs: DataFrame, sizes: range, maps: dict[int, np.ndarray], min_count: int, bits: int) -> np.ndarray:
    """A map of ``1 << bits`` bits, 64 to a number, in which the counters that reach ``min_count`` are set.

    Phrases of the given ``sizes`` are counted that may be frequent by the ``maps`` of smaller sizes.
    """
    known = docs.sparkSession.sparkContext.broadcast(maps)
    kind = np.min_scalar_type(min_count)  # no counter goes beyond it

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << bits, kind)
        for lang, corpus in _by_lang(batches):
            for size, keys, _ in _candidates(lang, corpus, sizes[-1], known.value):
                if size in sizes:
                    slots, n = np.unique(keys >> np.uint64(64 - bits), return_counts=True)
                    counters[slots] = np.minimum(counters[slots] + n, min_count)
        for at in range(0, len(counters), _BLOCK):
            block = counters[at:at + _BLOCK]
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([block.tobytes()])], ["at", "counters"])

    def add(blocks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(block.as_buffer(), kind).astype(np.int64) for block in blocks.column("counters"))
        return pa.table([blocks.column("at")[:1], pa.array([np.packbits(total >= min_count, bitorder="little").tobytes()])],
                        names=["at", "bits"])

    out = np.zeros((1 << bits) // 8, np.uint8)
    found = docs.mapInArrow(count, "at long, counters binary").groupBy("at").applyInArrow(add, "at long, bits binary")
    for row in found.toArrow().to_pylist():  # of a fixed size in all
        out[row["at"] // 8:][:len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out.view("<u8")


class Totals:
    """Phrases and how often each occurred, found by their sorted keys."""

    def __init__(self):
        self.keys, self.counts, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.phrases: list[str] = []

    def add(self, keys: np.ndarray, phrase: Callable[[int], str]) -> None:
        """Count an occurrence for each of ``keys``; ``phrase`` gives the text of the key at an index."""
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        at = np.searchsorted(self.keys, keys)
        old = np.append(self.keys, np.uint64(0))[at] == keys
        old &= at < len(self.keys)
        self.counts[at[old]] += counts[old]
        at, new = at[~old], len(self.phrases)
        self.phrases += map(phrase, first[~old].tolist())
        self.keys = np.insert(self.keys, at, keys[~old])
        self.counts = np.insert(self.counts, at, counts[~old])
        self.place = np.insert(self.place, at, np.arange(new, len(self.phrases)))


def _rows(held: dict[str, Totals]) -> Iterator[pa.RecordBatch]:
    for lang, totals in held.items():
        counts = np.zeros(len(totals.phrases), np.int64)
        counts[totals.place] = totals.counts
        for i in range(0, len(counts), _BLOCK):
            phrases = pa.array(totals.phrases[i:i + _BLOCK], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases,
                                              pa.array(counts[i:i + _BLOCK])], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, totals: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its exact number of occurrences, for phrases of 1 to ``longest`` words.

    ``docs`` has lang and text, ``totals`` the words ``n`` of each lang.
    """
    context = docs.sparkSession.sparkContext
    words = totals.agg(F.sum("n")).first()[0] or 0
    shards = max(1, ceil(words / SHARD_WORDS), min(context.defaultParallelism, ceil(words / _LEAST_WORDS)))
    docs, bits, maps = docs.coalesce(shards), min(FILTER_BITS, max(16, (words // 8).bit_length())), {}
    for sizes in (range(1, min(longest, 2) + 1), range(3, longest + 1)):
        if sizes:
            maps |= dict.fromkeys(sizes, _counter_map(docs, sizes, maps, min_count, bits))
    chosen = context.broadcast(maps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Totals] = {}
        for lang, corpus in _by_lang(batches):
            own = held.setdefault(lang, Totals())
            for size, keys, place in _candidates(lang, corpus, longest, chosen.value):
                own.add(keys, lambda i: corpus.phrase(place[i], size))
            if sum(len(totals.phrases) for totals in held.values()) > HELD_PHRASES:
                yield from _rows(held)
                held.clear()
        yield from _rows(held)

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase") \
        .agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)


def word_totals(docs: DataFrame) -> DataFrame:
    """The number of words ``n`` of all texts of each ``lang``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(words.first) for words in words_of(batch.column("text"), WORD_BYTES)]
            sizes = pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), sizes], ["lang", "n"])
    return docs.mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, most: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` highest-scoring phrases of 2 to ``longest`` words in each language.

    A phrase lies within a piece of text between marks (.,;:!?) and line ends;
    its words are parted by spaces and tabs and compared in lower case (A-Z).
    ``a`` counts its occurrences, overlapping ones included, and must reach
    ``min_count``. Cut after some word, it has parts with ``l`` and ``r``
    occurrences, and the score compares ``a`` with what chance would give:
    1000 * a * n / (l * r), rounded down, with ``n`` words in the language. The
    lowest-scoring cut counts, the earliest of several. A phrase that stands
    only within one longer phrase is left to that one.

    Returns lang, rank (from 1), phrase, a, l, r, n and score. Equal scores go by
    ``a``, then by phrase. A null text counts as empty, a null language as
    "und". Repeated rows count each time. Other columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    totals = stage(word_totals(docs), work_dir(spark, "phrase-totals"))
    counted = stage(frequent_phrases(docs, totals, min_count, longest), work_dir(spark, "phrases"))
    words = counted.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    # A longer phrase that holds this one and is as frequent extends it by one word or holds one that does.
    longer = words.where("size > 2").select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    kept = words.where("size > 1").join(longer, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]) \
        .join(counted.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]) \
        .join(totals, "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")  # products may pass 64 bits
    cuts = cuts.withColumns({"top": wide("a") * wide("n") * 1000, "bottom": wide("l") * wide("r")}) \
        .withColumn("score", F.expr("top div bottom"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("own")) \
        .select("lang", "phrase", "a", "own.l", "own.r", "n", "own.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language among the documents."""
    return collocations(spark.read.parquet(table_path(sf_dir, "documents")))
