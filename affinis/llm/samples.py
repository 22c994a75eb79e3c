"""Bounded samples of labelled and unlabelled texts for fitting models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def fold(folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def sample_texts(docs: DataFrame, chosen: DataFrame, most: int) -> pa.Array:
    """Texts of at most ``most`` of the chosen documents (doc_id), drawn by a hash of their ids."""
    ids = chosen.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")  # at most ``most`` ids
    return texts.select(F.coalesce("text", F.lit("")).alias("text")).toArrow().column("text").combine_chunks()
