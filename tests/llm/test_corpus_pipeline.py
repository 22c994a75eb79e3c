import hashlib
import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total, schema = docs.count(), docs.schema
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_copies", "repeats", "decontamination", "tokens"]
    left = [total]
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf001)
        assert docs.schema == schema
        left.append(docs.count())
    assert total > left[1] > left[2] > 0.6 * total


def test_all_stages(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    assert 0.5 * len(ids) < len(rows) == len({r.doc_id for r in rows}) and {r.doc_id for r in rows} <= ids
    assert all(r.n_tokens > 0 for r in rows)
    assert all(len(r.ids) == 4 * r.n_tokens and hashlib.sha256(r.ids).hexdigest() == r.ids_sha256 for r in rows)


def test_stages_take_odd_rows_empty_tables_and_columns_of_any_name(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    text = "A sentence that is quite good and says a thing or two about the world, in order. " * 3
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, None, "c"), (4, "", None), (None, "no id here", "d")]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, _score string, _of int, _cuts int, id int")
    spark.createDataFrame([(1, 1), (2, 1), (9, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for part in (docs, docs.where("false")):
            got = stage(spark, part, folder)
            assert name == "tokens" or got.schema == docs.schema, name
            assert got.count() <= part.count(), name
