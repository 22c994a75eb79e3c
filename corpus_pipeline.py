"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder of tables) and works on what the stage
before it kept. ``run`` writes each stage's result to the shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from affinis.llm import byte_bpe, decontaminate, near_copies, quality, repeats
from affinis.llm.samples import fold
from affinis.session import work_dir
from affinis.sources.tables import table_path

#: Characters that a task of the last stage encodes together: its workers still hold memory from the earlier stages.
BLOCK_CHARS = 6_000_000
#: Bytes of rows that go to a Python worker at a time.
BATCH_BYTES = "8m"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a stage, and what the session runs after it, with small Arrow batches, as long texts make large ones."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)
    return run_stage


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labelled ones outside the held-out fold."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(fold(4) != 2)
    model = quality.train(docs, labels, docs.where(fold(4) != 2))
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any name there is
    return quality.add_score(docs, model, score).where(F.col(score) >= quality.THRESHOLD).drop(score)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest id. Repeated rows become one.

    Documents without an id can't be told apart by it, so they stay.
    """
    copies = near_copies.near_copies(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one."""
    left = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Those without an id share one fate."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    hit = found.where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")


@in_small_batches
def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and digests that show they decode to its text."""
    return byte_bpe.tokens_with_digests(docs, block_chars=BLOCK_CHARS)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
