import numpy as np
import pyarrow as pa
import pytest

from affinis.llm import quality


def test_odd_texts_have_finite_features():
    x = quality.features(pa.array([None, "", " ", "\n\n", "é", "word " * 50000]))
    assert np.isfinite(x).all() and (x[0] == x[1]).all()


def test_learns_from_good_and_mixed_examples():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (3000, 5)), rng.normal(3, 1, (1000, 5))
    model = quality.fit(good[:1000], np.concatenate([good[1000:], bad[:500]]), prior=0.8)
    assert (model.score(good) > 0.5).mean() > 0.95 and (model.score(bad) < 0.5).mean() > 0.95


def test_needs_a_good_example(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="no document"):
        quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"), docs)


def test_empty_tables_repeated_rows_and_a_column_called_score(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    model = quality.train(docs.where("false"), labels, docs.where("false"))
    assert [round(r.score, 6) for r in quality.add_score(docs, model).collect()] == [0.5] * 3
    assert quality.add_score(docs.where("false"), model).count() == 0


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = quality.scored_documents(spark, root)
    rows = got.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert got.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    print(len(good), np.mean(good), len(bad), np.mean(bad))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1
