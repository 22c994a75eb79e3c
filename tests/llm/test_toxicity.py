import numpy as np
import pyarrow as pa
import pytest

from affinis.llm import toxicity


def test_odd_texts_score_without_failing():
    model = toxicity.Model(np.ones(27 ** 3, np.float32), 1, 0)
    scores = model.score(pa.array([None, "", " ", "é", "a b c d e", "x" * 100000, "word " * 5000]))
    assert np.isfinite(scores).all() and scores[0] == scores[1]
    assert len(model.score(pa.array([], pa.string()))) == 0


def test_finds_altered_insults():
    """The insult is made up for the test."""
    rng = np.random.default_rng(0)
    word = lambda: "".join(rng.choice(list("aeiounrstl"), rng.integers(2, 9)))
    texts = [" ".join(word() for _ in range(40)) for _ in range(600)]
    toxic = [f"{t} {'gribzak' + rng.choice(['', 'o', 'ed', 'ish'])} {t[:30]}" for t in texts[:200]]
    model = toxicity.fit(pa.array(toxic), pa.array(texts[200:500]))
    altered = [f"{t} {w}" for t in texts[500:550] for w in ("gri-bzak", "GRIBZAKS!", "g r i b z a k", "grribzaak", "gríbzák")]
    assert (model.score(pa.array(altered)) >= 0.7).mean() > 0.9
    assert (model.score(pa.array(texts[550:])) >= 0.7).mean() < 0.05


def test_needs_both_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="both"):
        toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = toxicity.scored_documents(spark, root)
    rows = got.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    print(len(toxic), np.mean(toxic), len(clean), np.mean(clean))
    assert np.mean(toxic) > 0.6 and np.mean(clean) < 0.05  # about 290 toxic documents to learn from
