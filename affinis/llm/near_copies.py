"""Near-copies of whole texts: an exact Jaccard join on word n-grams.

A text's set of word n-grams is hashed into groups, and the group counts are a
point in an R-tree. The sum of two points' smaller coordinates bounds the
overlap of their sets from above; pairs that pass are checked exactly. As boxes
of unrelated texts overlap in so many dimensions, one tree over a corpus would
compare almost everything. So texts are first dealt to groups in which similar
ones meet, and each group has a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from affinis.llm.similar import IdFilter, band_keys, components, links, set_id, shared_keys
from affinis.llm.stages import discard, staged
from affinis.llm.words import NON_SPACE, shingles, words_of
from affinis.sources.tables import table_path

#: At a similarity of 0.8, 30 keys of 3 minima miss a link with a chance of 3e-10, and of 7e-13 at 0.85.
BANDS, ROWS = 30, 3


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for words in words_of(texts, NON_SPACE):
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), words.row):
            yield i, shingles(words.hashes[a:b], size)


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per text: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two texts are linked if the Jaccard similarity of their sets of ``size``
    consecutive words is at least ``percent`` percent. Words end at ASCII white
    space, and A-Z count as lower case. A text of fewer words is one shingle. A
    text without words, or null, has none and is linked with nothing. Repeated
    rows stay; a null id is no smallest id, unless it is alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key_type = docs.schema["key"].dataType
    schema = T.StructType([T.StructField("key", key_type), T.StructField("n", T.LongType()),
                           T.StructField("id", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(key_type), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            seen, rows = set(), []
            for i, own in _sets(batch.column("text"), size):
                name = set_id(own) if len(own) else None
                new = name is not None and name not in seen
                seen.add(name)
                rows.append((len(own), name, band_keys(own, BANDS, ROWS) if new else None))
            columns = [batch.column("key"), *(zip(*rows) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t)
                                              for c, t in zip(columns, types)], schema.names)

    sketches = staged(docs.mapInArrow(sketch, schema), "text-sketches")
    groups = shared_keys(sketches.select(F.explode("keys").alias("key"), "id"))
    wanted = spark.sparkContext.broadcast(IdFilter(groups.select("id")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {set_id(s): s for _, s in _sets(batch.column("text"), size) if len(s)}
            ids = np.array(list(own), np.int64)
            ids = ids[wanted.value.has(ids)].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                              pa.array([own[i].tobytes() for i in ids], pa.binary())], ["id", "members"])

    sets = staged(docs.select("text").mapInArrow(members, "id long, members binary") \
        .join(groups.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "text-shingles")
    linked = components(links(groups, sets, percent))
    discard(groups, sets)
    found = sketches.select("key", "n", "id").join(linked, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    smallest = found.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    return found.join(smallest, "component", "left").select(
        F.col("key").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copies among all documents: four-word shingles with a similarity of 0.85 or more."""
    return near_copies(spark.read.parquet(table_path(sf_dir, "documents")), size=4, percent=85)
