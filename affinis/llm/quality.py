"""A text-quality classifier learnt from trusted good texts and unlabelled ones.

There are no reliable examples of bad text, only texts known to be good and a
mixture of both kinds. With the share ``prior`` of good texts in the mixture,
the risk on bad texts is the risk on the mixture less the good texts' part. That
difference is kept from going below zero (the non-negative unbiased risk), so a
flexible model can't win by pushing it down.

Features describe the form of a text, not its words: which kinds of characters
follow each other, and how often words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from affinis.llm.samples import fold, sample_texts
from affinis.llm.words import NON_SPACE, words_of
from affinis.sources.tables import table_path

#: Most texts of either kind that a model is fitted on.
SAMPLE = 8000
#: A text scoring less is rejected.
THRESHOLD = 0.7

#: Kinds of bytes: each of these marks is one; lower case, upper case, digits, control and non-ASCII bytes follow.
_MARKS = b" \n.,!?|#$%&*'\"-:;<>/=_()[]{}"
_KINDS = 32
_KIND = np.full(256, len(_MARKS) + 2, np.int64)
for _i, _b in enumerate(_MARKS):
    _KIND[_b] = _i
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = len(_MARKS)
_KIND[ord("A"):ord("Z") + 1] = len(_MARKS) + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte-kind pairs, and figures on length and repetition. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    out = np.zeros((len(texts), _KINDS * _KINDS + 5), np.float32)
    for words in words_of(texts, NON_SPACE):
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), words.row):
            kinds = _KIND[np.frombuffer(texts[i].as_buffer(), np.uint8)]
            pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
            own = words.hashes[a:b]
            n = max(1, b - a)
            out[i, :-5] = np.sqrt(pairs / max(1, len(kinds)))
            out[i, -5:] = (np.log1p(b - a), np.mean(own[1:] == own[:-1]) if n > 1 else 0,
                           len(np.unique(own)) / n, len(np.unique(own)) / n ** 0.8, len(kinds) / n / 10)
    return out


class Model:
    """A network with one hidden layer on standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.weights[0] + self.weights[1], 0)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self._hidden(x) @ self.weights[2] + self.weights[3][0], -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, hidden: int = 24, seed: int = 0) -> Model:
    """Minimise the non-negative unbiased risk with logistic loss and Adam.

    Without examples of either kind, the model gives every text the prior.
    """
    if not len(good) or not len(mixed):
        flat = [np.zeros((good.shape[1], 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])]
        return Model(np.zeros(good.shape[1]), np.ones(good.shape[1]), flat)
    rng = np.random.default_rng(seed)
    mean, scale = mixed.mean(0), mixed.std(0) + 0.01
    good, mixed = (np.clip((x - mean) / scale, -8, 8) for x in (good, mixed))
    weights = [rng.normal(0, (2 / good.shape[1]) ** 0.5, (good.shape[1], hidden)).astype(np.float32),
               np.zeros(hidden, np.float32), rng.normal(0, 0.2, hidden).astype(np.float32), np.zeros(1, np.float32)]
    model = Model(mean, scale, weights)
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    sigmoid = lambda f: 1 / (1 + np.exp(-np.clip(f, -30, 30)))
    for step in range(1, steps + 1):
        parts = [data[rng.integers(0, len(data), 1024)] for data in (good, mixed)]
        layers = [model._hidden(x) for x in parts]
        p_good, p_mixed = (sigmoid(h @ weights[2] + weights[3][0]) for h in layers)
        bad_risk = -np.log1p(-np.minimum(p_mixed, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-7)).mean()
        if bad_risk >= 0:  # d/df of the whole risk
            slopes = [(prior * (p_good - 1) - prior * p_good) / len(p_good), p_mixed / len(p_mixed)]
        else:  # go back up the part that fell below zero
            slopes = [prior * p_good / len(p_good), -p_mixed / len(p_mixed)]
        gradients = [1e-4 * w for w in weights]
        for x, h, slope in zip(parts, layers, slopes):
            back = slope[:, None] * weights[2] * (h > 0)
            for g, own in zip(gradients, (x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True))):
                g += own
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame, most: int = SAMPLE) -> Model:
    """Fit on at most ``most`` documents labelled good, and as many of ``unlabelled``.

    The prior is the share of good ones among the labelled documents. Without
    any labelled good document there is nothing to learn, which is an error.
    """
    known = labels.where("quality is not null").agg(F.avg("quality"), F.count("*")).first()
    if not known[0]:
        raise ValueError("no document is labelled good")
    good = features(sample_texts(docs, labels.where("quality = 1"), most))
    return fit(good, features(sample_texts(docs, unlabelled, most)), min(0.98, known[0]))


def add_score(docs: DataFrame, model: Model, to: str = "score") -> DataFrame:
    """Add each text's probability of being good. A null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([f for f in docs.schema if f.name != to] + [T.StructField(to, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(features(batch.column("text").slice(i, 1000)))
                      for i in range(0, batch.num_rows, 1000)]
            keep = [n for n in batch.schema.names if n != to]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep),
                                              pa.array(np.concatenate([[], *scores]), pa.float64())], [*keep, to])
    return docs.mapInArrow(run, schema)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score from a model that has seen no label of the held-out fold."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    model = train(docs, labels.where(fold(4) != 2), docs.where(fold(4) != 2))
    return add_score(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
