"""Token ids of a corpus as compact binary files, and their reader.

Ids are replaced by their frequency rank over the whole corpus, so that common
tokens take one byte. A rank is written in one to four bytes; the lengths stand
apart in control bytes, four ranks to each. A reader looks control bytes up in
a table of byte masks and fills whole arrays at once.

File layout, all integers little-endian: ``MAGIC``; u32 size of the vocabulary;
u32 token id of every rank; then blocks until the end. A block is u32 number of
texts, u64 number of tokens, u64 number of data bytes; per text an i64 key, a
u8 that is 1 if the key is not null, and a u32 token count; control bytes; data
bytes.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from affinis.llm.files import fresh_name, open_store
from affinis.llm.words_cache import encode_texts
from affinis.session import work_dir
from affinis.sources.tables import table_path

MAGIC = b"RANKS\x01\r\n"
#: Tokens after which a block ends.
BLOCK_TOKENS = 1_000_000
_BLOCK = struct.Struct("<IQQ")
#: For every control byte, which of the 4 x 4 bytes of its ranks are stored.
_STORED = (np.arange(4) <= (np.arange(256)[:, None, None] >> np.arange(0, 8, 2)[:, None] & 3)).reshape(256, 16)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    padded = np.zeros(-len(ranks) % 4 + len(ranks), "<u4")
    padded[:len(ranks)] = ranks
    lengths = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = lengths[:, 0] | lengths[:, 1] << 2 | lengths[:, 2] << 4 | lengths[:, 3] << 6
    stored = _STORED[control].reshape(-1, 4)[:len(ranks)]
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[:len(ranks)][stored].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The inverse of ``pack_ranks``."""
    out = np.zeros((count, 4), np.uint8)
    out[_STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def write_file(out: BinaryIO, ids_by_rank: np.ndarray, texts: Iterable[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write (key, ids) pairs in the given order; returns the numbers of texts and tokens."""
    rank = np.zeros(int(ids_by_rank.max(initial=0)) + 1, "<u4")
    rank[ids_by_rank] = np.arange(len(ids_by_rank))
    out.write(MAGIC + struct.pack("<I", len(ids_by_rank)) + ids_by_rank.astype("<u4").tobytes())
    block: list = []
    size = n_texts = n_tokens = 0

    def flush() -> None:
        keys = np.array([k or 0 for k, _ in block], "<i8")
        known = np.array([k is not None for k, _ in block], np.uint8)
        counts = np.array([len(ids) for _, ids in block], "<u4")
        control, data = pack_ranks(rank[np.concatenate([ids for _, ids in block])])
        out.write(_BLOCK.pack(len(block), size, len(data)))
        for part in (keys, known, counts):
            out.write(part.tobytes())
        out.write(control)
        out.write(data)

    for key, ids in texts:
        block.append((key, ids))
        size, n_texts, n_tokens = size + len(ids), n_texts + 1, n_tokens + len(ids)
        if size >= BLOCK_TOKENS:
            flush()
            block, size = [], 0
    if block:
        flush()
    return n_texts, n_tokens


def read_file(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """The (key, ids) pairs of a file, in order."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    ids_by_rank = np.frombuffer(file.read(4 * struct.unpack("<I", file.read(4))[0]), "<u4")
    while head := file.read(_BLOCK.size):
        n_texts, n_tokens, n_data = _BLOCK.unpack(head)
        keys = np.frombuffer(file.read(8 * n_texts), "<i8").tolist()
        known = file.read(n_texts)
        counts = np.frombuffer(file.read(4 * n_texts), "<u4")
        ids = ids_by_rank[unpack_ranks(file.read((n_tokens + 3) // 4), file.read(n_data), n_tokens)]
        for key, is_known, own in zip(keys, known, np.split(ids, np.cumsum(counts)[:-1])):
            yield (key if is_known else None), own


def _squeezed(ids: np.ndarray) -> bytes:
    return len(ids).to_bytes(4, "little") + pa.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
                                                        "zstd", asbytes=True)


def _unsqueezed(value: bytes) -> np.ndarray:
    size = int.from_bytes(value[:4], "little")
    planes = pa.decompress(value[4:], decompressed_size=4 * size, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write token files in ascending order of ``id_col``.

    ``tokenizer`` is the content of a tokenizer's JSON file. ``id_col`` is an
    integer; null ids come first. A null text counts as empty. Returns one row
    per file: ``file``, ``position`` (order of the files), ``n_texts`` and
    ``start``, the number of tokens in all files before it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_squeezed(np.append(np.frombuffer(own, "<u4"), np.uint32(end_id)))
                   for own in encode_texts(shared.value, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])

    staged = work_dir(spark, "token-ids")
    docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text")) \
        .mapInArrow(encode, "key long, ids binary").write.option("compression", "none").parquet(staged)
    encoded = spark.read.schema("key long, ids binary").parquet(staged)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column("ids").to_pylist():
                own = np.bincount(_unsqueezed(value), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # One row per vocabulary entry at most, so the driver can hold it.
    counts = (encoded.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").select("id").toPandas())
    ids_by_rank = spark.sparkContext.broadcast(counts["id"].to_numpy("<u4"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        position = TaskContext.get().partitionId()
        name = fresh_name(f"tokens-{position:06d}", ".bin")
        texts = ((key, _unsqueezed(value)) for batch in batches
                 for key, value in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()))
        with store.open_output_stream(f"{path}/{name}") as out:
            n_texts, n_tokens = write_file(out, ids_by_rank.value, texts)
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "position": position,
                                           "n_texts": n_texts, "n_tokens": n_tokens}])

    files = (encoded.repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(write, "file string, position long, n_texts long, n_tokens long")).toPandas()
    files = files.sort_values("position")
    files["start"] = files["n_tokens"].cumsum() - files["n_tokens"]
    return spark.createDataFrame(files[["file", "position", "n_texts", "start"]],
                                 "file string, position long, n_texts long, start long")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every text of the files: ``id_col``, ``start`` (tokens of all texts before it), ``n_tokens`` and ``ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                rows, held, start = [], 0, row["start"]
                with store.open_input_stream(path) as file:
                    for key, ids in read_file(file):
                        rows.append((key, start, len(ids), ids.tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held >= BLOCK_TOKENS:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          [id_col, "start", "n_tokens", "ids"])

    return (files.where("n_texts > 0").repartition(max(1, files.count()), "file")
            .mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids binary"))


def corpus_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one starts, its length and its CRC-32."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    files = write_token_files(docs, tokenizer, end_id=2, folder=work_dir(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
