"""A toxicity classifier with a subsequence string kernel.

Two words are similar if they share subsequences of three letters; a shared
subsequence counts less the more characters lie between its letters. So an
insult keeps most of its similarity when letters are inserted, dropped or
spaced out, or when it gets another ending.

A support vector machine is trained on words of labelled documents, described by
their kernel with a set of landmark words (the Nyström method). As only whole
documents are labelled, the words that make a document toxic are found by
turns: fit, then pick each toxic document's highest-scoring word, and fit
again. A document's score is that of its highest word.

The machine's decision is a weighted sum of kernels with the landmarks, and a
kernel is a sum over subsequences. Both sums collapse into one table of weights
per letter triple, which makes scoring a corpus a matter of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from affinis.llm.samples import fold, sample_texts
from affinis.llm.words import NON_SPACE, Words, words_of
from affinis.sources.tables import table_path

#: Most documents of either label that a model is fitted on.
SAMPLE = 2500
#: A document scoring at least this is toxic.
THRESHOLD = 0.7
#: What each character within a subsequence's span multiplies its weight by.
DECAY = 0.6
#: Longest span of a subsequence, and longest word taken whole, in bytes; longer words are taken in overlapping parts.
SPAN, WIDTH = 7, 24
LANDMARKS = 240

#: Letters a to z are 1 to 26, whatever their case; other bytes are 0, a gap. The second byte of an accented Latin
#: letter counts as its base letter.
_LETTER = np.zeros(256, np.int64)
for _i in range(26):
    _LETTER[ord("a") + _i] = _LETTER[ord("A") + _i] = _i + 1
for _i, _base in enumerate("aaaaaaaceeeeiiiidnooooo ouuuuypy"):
    _LETTER[0x80 + _i] = _LETTER[0xA0 + _i] = max(0, ord(_base) - 96)
_LETTER[0x9F] = 19  # sharp s
_TRIPLES = 27 ** 3
_VALID = np.ones((27, 27, 27), np.float32)
_VALID[0] = _VALID[:, 0] = _VALID[:, :, 0] = 0
_VALID = _VALID.ravel()


def _subsequences(letters: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Weight and triple numbers of each subsequence position, for words as rows of letters."""
    width = letters.shape[1]
    for i in range(width - 2):
        for k in range(i + 2, min(width, i + SPAN)):
            ends = letters[:, i] * 729 + letters[:, k]
            for j in range(i + 1, k):
                yield DECAY ** (k - i - 2), ends + letters[:, j] * 27


def kernel_sums(letters: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum the table's entries over each word's subsequences, scaled by the word's own size."""
    out = np.zeros((len(letters), *table.shape[1:]), np.float32)
    size = np.full(len(letters), 1e-3, np.float32)
    for weight, triple in _subsequences(letters):
        out += np.float32(weight) * table[triple]
        size += np.float32(weight * weight) * _VALID[triple]
    return out / np.sqrt(size).reshape(-1, *[1] * (table.ndim - 1))


def _triple_table(letters: np.ndarray) -> np.ndarray:
    """Each word's subsequence weights, as a column; a product with it is the kernel with that word."""
    table = np.zeros((_TRIPLES, len(letters)), np.float32)
    size = np.full(len(letters), 1e-3, np.float32)
    for weight, triple in _subsequences(letters):
        np.add.at(table, (triple, np.arange(len(letters))), weight * _VALID[triple])
        size += weight * weight * _VALID[triple]
    return table / np.sqrt(size)


def distinct_words(words: Words, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of the distinct words of some texts, and (text, word) pairs that say where they stand.

    Letters spelt out one by one (four or more in a row) are also taken together
    as one word, and words over ``WIDTH`` bytes in overlapping parts.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start, end, keys = words.start, words.end, words.hashes
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + words.row:][:len(words.first)]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    single = np.concatenate([[False], end - start == 1, [False]])
    opens, closes = np.flatnonzero(single[1:] & ~single[:-1]), np.flatnonzero(~single[1:] & single[:-1])
    spelt = [(t, start[a], end[min(b, c) - 1]) for a, b in zip(opens, closes) if b - a >= 4
             for t, a, c in ((text[a], a, words.first[text[a] + 1]),) if min(b, c) - a >= 4]
    long = np.flatnonzero(end - start > WIDTH)
    spans = [*spelt, *((text[i], start[i], end[i]) for i in long)]
    parts = [(t, at, min(b, at + WIDTH)) for t, a, b in spans for at in range(a, max(a + 1, b - SPAN), WIDTH - SPAN)]
    whole = np.ones(len(keys), bool)
    whole[long] = False
    unique, first, place = np.unique(keys[whole], return_index=True, return_inverse=True)
    more = np.array(parts, np.int64).reshape(-1, 3)
    begin = np.concatenate([(offsets[text] + start)[whole][first], offsets[more[:, 0]] + more[:, 1]])
    length = np.concatenate([(end - start)[whole][first], more[:, 2] - more[:, 1]])
    at = begin[:, None] + np.arange(WIDTH)
    letters = np.where(np.arange(WIDTH) < length[:, None], _LETTER[data[np.minimum(at, len(data) - 1)]], 0) \
        if len(data) else np.zeros((0, WIDTH), np.int64)
    return letters, np.concatenate([text[whole], more[:, 0]]), \
        np.concatenate([place, len(unique) + np.arange(len(more))])


class Model:
    """Weights of letter triples, and how a document's highest sum becomes a probability."""

    def __init__(self, table: np.ndarray, slope: float, shift: float):
        self.table, self.slope, self.shift = table, slope, shift

    def word_sums(self, letters: np.ndarray) -> np.ndarray:
        out = np.zeros(len(letters), np.float32)
        width = WIDTH - np.argmax(letters[:, ::-1] > 0, axis=1)
        for low, high in ((0, 8), (8, 12), (12, 16), (16, WIDTH)):
            own = np.flatnonzero((width > low) & (width <= high))
            out[own] = kernel_sums(letters[own, :high], self.table)
        return out

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The highest word of each text; 0 for a text without words."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        out = np.zeros(len(texts))
        for words in words_of(texts, NON_SPACE):
            letters, text, word = distinct_words(words, texts)
            np.maximum.at(out, words.row + text, self.word_sums(letters)[word])
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that a text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.shift, -30, 30)))


def _svm(x: np.ndarray, times: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights that minimise the squared hinge loss, both classes weighing the same; the last one is the intercept.

    ``times`` says how often each example counts, and is negative for the negative class.
    """
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)
    y = np.sign(times).astype(np.float32)
    share = np.where(y > 0, times / max(1, times[y > 0].sum()), times / min(-1, times[y < 0].sum())).astype(np.float32) / 2
    w, last = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    rate = 0.5 / np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2
    for step in range(steps):  # accelerated gradient descent
        ahead = w + step / (step + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead + rate * (2 * x.T @ (share * y * slack) - penalty * ahead)
    return w


def fit(toxic: pa.Array, clean: pa.Array, rounds: int = 6, seed: int = 0) -> Model:
    """Fit on whole toxic and clean texts."""
    rng = np.random.default_rng(seed)
    texts = pa.concat_arrays([toxic, clean]).cast(pa.large_binary()).fill_null(b"")
    found = [(words.row, *distinct_words(words, texts)) for words in words_of(texts, NON_SPACE)]
    letters, inverse = np.unique(np.concatenate([f[1] for f in found]).astype(np.int8), axis=0, return_inverse=True)
    letters = letters.astype(np.int64)
    shift = np.cumsum([0, *(len(f[1]) for f in found)])
    pairs = np.unique(np.concatenate([np.stack([row + text, inverse[s + word]], 1)
                                      for s, (row, _, text, word) in zip(shift, found)]), axis=0)
    bad = pairs[:, 0] < len(toxic)
    in_toxic, in_clean = (np.bincount(pairs[m, 1], minlength=len(letters)) for m in (bad, ~bad))
    # To begin with, a word is as suspicious as its subsequences are more frequent in toxic texts than in clean ones.
    rates = []
    for counts, n in ((in_toxic, len(toxic)), (in_clean, len(clean))):
        total = sum(np.bincount(triple, weight * counts, _TRIPLES) for weight, triple in _subsequences(letters))
        rates.append((total + 1) / n)
    score = kernel_sums(letters, (np.log(rates[0] / rates[1]) * _VALID).astype(np.float32))
    suspicious = pairs[bad]
    known_clean = np.flatnonzero((in_clean > 0) & (letters > 0).any(1))
    for _ in range(rounds):
        order = np.lexsort((-score[suspicious[:, 1]], suspicious[:, 0]))
        ranked = suspicious[order]
        highest = ranked[np.unique(ranked[:, 0], return_index=True)[1], 1]
        chosen, times = np.unique(highest[(score[highest] > 0) & (in_clean[highest] == 0)], return_counts=True)
        hard = known_clean[np.argsort(-score[known_clean])[:4000]]
        against = np.union1d(hard, rng.choice(known_clean, min(8000, len(known_clean)), replace=False))
        landmarks = np.concatenate([rng.permutation(own)[:LANDMARKS // 2] for own in (chosen, against)])
        by_triple = _triple_table(letters[landmarks])
        values, vectors = np.linalg.eigh(by_triple.T @ by_triple)
        root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        sample = np.concatenate([chosen, against])
        x = np.concatenate([kernel_sums(letters[sample[i:i + 2000]], by_triple) for i in range(0, len(sample), 2000)])
        w = _svm(x @ root, np.concatenate([times, np.full(len(against), -1)]))
        model = Model(by_triple @ (root @ w[:-1]), 1, 0)
        score = model.word_sums(letters) + w[-1]
    return _calibrate(model, model.highest(toxic), model.highest(clean))


def _calibrate(model: Model, toxic: np.ndarray, clean: np.ndarray) -> Model:
    """Put the threshold where it parts the two groups best, half-way through the gap around it."""
    cuts = np.unique(np.concatenate([toxic, clean]))
    wrong = np.searchsorted(np.sort(toxic), cuts, "right") / len(toxic) \
        + 1 - np.searchsorted(np.sort(clean), cuts, "right") / len(clean)
    best = np.flatnonzero(wrong == wrong.min())
    cut = (cuts[best[0]] + cuts[min(best[-1] + 1, len(cuts) - 1)]) / 2
    slope = 4 / max(1e-3, np.median(toxic) - np.median(clean))
    return Model(model.table, slope, np.log(THRESHOLD / (1 - THRESHOLD)) - slope * cut)


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model:
    """Fit on at most ``most`` documents of either label; both kinds must be there."""
    toxic, clean = (sample_texts(docs, labels.where(F.col("toxic") == label), most) for label in (1, 0))
    if not len(toxic) or not len(clean):
        raise ValueError("both toxic and clean documents must be labelled")
    return fit(toxic, clean)


def add_score(docs: DataFrame, model: Model, to: str = "score") -> DataFrame:
    """Add each text's probability of being toxic. A null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([f for f in docs.schema if f.name != to] + [T.StructField(to, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [n for n in batch.schema.names if n != to]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep),
                                              pa.array(shared.value.score(batch.column("text")), pa.float64())],
                                             [*keep, to])
    return docs.mapInArrow(run, schema)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score from a model that has seen no label of the held-out fold."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    return add_score(docs, train(docs, labels.where(fold(3) != 1))).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
