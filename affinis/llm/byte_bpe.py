"""Byte-level BPE over a corpus, encoding every distinct word only once.

1. Each task cuts its texts at single spaces, which no token of the split
   pattern crosses, and numbers the distinct pieces of each block of texts. A
   text becomes the numbers of its pieces in order of position. Blocks are
   written to the shared work folder.
2. The distinct pieces of all blocks are shuffled by a hash of their text, so
   that equal pieces meet, and each distinct one is encoded once.
3. Token ids go back to the blocks that hold the piece, where each text is put
   together again by position. Only distinct pieces travel, never positions.

Blocks are cut by size, so no task holds more than one block of texts however
often a word occurs. Decoding looks token ids up in the vocabulary's table of
token bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from urllib.parse import unquote
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from affinis.llm.files import open_store
from affinis.session import work_dir
from affinis.sources.tables import table_path

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters of text whose pieces are numbered together. Smaller blocks take less memory, but shuffle more pieces.
BLOCK_CHARS = 24_000_000
#: Groups that the distinct pieces of a block are shuffled in; one byte names a group.
GROUPS = 256
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Token ids that a task sends on at a time.
SENT_BYTES = 1 << 20

_TOUCHING = re.compile(r" \s|\s ")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pieces(text: str) -> list[str]:
    """Cut a text before single spaces between other characters; the spaces are left out."""
    return _INNER_SPACE.split(text) if _TOUCHING.search(text) else text.split(" ")


def _squeeze(values: list[bytes]) -> bytes:
    """Many short byte strings as one compressed value."""
    sizes = np.array([len(values), *map(len, values)], "<u4").tobytes()
    return len(sizes).to_bytes(4, "little") + pa.compress(b"".join([sizes, *values]), "zstd", asbytes=True) \
        + sum(map(len, values)).to_bytes(8, "little")


def _unsqueeze(value: bytes) -> list[bytes]:
    head, size = int.from_bytes(value[:4], "little"), int.from_bytes(value[-8:], "little")
    data = pa.decompress(value[4:-8], decompressed_size=head + size, codec="zstd", asbytes=True)
    ends = np.cumsum(np.frombuffer(data[4:head], "<u4"), dtype=np.int64) + head
    return [data[a:b] for a, b in zip([head, *ends.tolist()], ends.tolist())]


def _number_pieces(id_type: pa.DataType, schema: pa.Schema, block_chars: int):
    def pack(block: list) -> pa.RecordBatch:
        numbers = defaultdict(count().__next__)
        codes, counts = [], []
        for _, text in block:
            first, *rest = _pieces(text or "")
            own = [numbers[(first,)], *map(numbers.__getitem__, rest)]  # the first piece has no space before it
            codes.append(np.array(own, np.uint32))
            counts.append(len(own))
        planes = np.concatenate(codes).view(np.uint8).reshape(-1, 4).T.tobytes()
        pieces = [(k[0] if isinstance(k, tuple) else " " + k).encode() for k in numbers]
        groups = bytes(crc32(p) % GROUPS for p in pieces)
        grouped = [[] for _ in range(GROUPS)]
        for group, piece in zip(groups, pieces):
            grouped[group].append(piece)
        values = [int.from_bytes(os.urandom(7), "big"), [key for key, _ in block], counts,
                  pa.compress(planes, "zstd", asbytes=True), groups, [_squeeze(g) for g in grouped]]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                block.append((key, text))
                size += len(text or "")
                if size >= block_chars:
                    yield pack(block)
                    block, size = [], 0
        if block:
            yield pack(block)
    return run


def _encode_pieces(ranks, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            encoded = []
            for value in batch.column("pieces").to_pylist():
                pieces = _unsqueeze(value)
                for p in pieces:
                    if p not in known:
                        known[p] = np.array(encoding.encode_ordinary(p.decode()), "<u4").tobytes()
                encoded.append(_squeeze([known[p] for p in pieces]))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("file"), batch.column("piece_group"),
                 pa.array(encoded, pa.binary())], ["block", "file", "piece_group", "ids"])
    return run


def _reassemble(names: list[str], id_type: pa.DataType):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        supply = {}
        for batch in batches:
            uri = batch.column("file")[0].as_py()
            for group, value in zip(batch.column("piece_group").to_pylist(), batch.column("ids")):
                supply[group] = iter(_unsqueeze(value.as_py()))
        store, path = open_store(unquote(uri))
        with store.open_input_file(path) as file:
            texts = pq.read_table(file, columns=["keys", "counts", "codes", "groups"],
                                  filters=[("block", "=", key[0].as_py())])
        ids = [next(supply[g]) for g in texts.column("groups")[0].as_py()]
        keys = texts.column("keys").combine_chunks().flatten()
        ends = np.cumsum(texts.column("counts")[0].values.to_numpy(), dtype=np.int64)
        planes = pa.decompress(texts.column("codes")[0].as_buffer(), decompressed_size=4 * int(ends[-1]), codec="zstd")
        planes = np.frombuffer(planes, np.uint8).reshape(4, -1)
        out, size, first, at = [], 0, 0, 0
        for end in ends.tolist():
            codes = planes[:, at:end].T.copy().view(np.uint32).ravel().tolist()
            out.append(b"".join(map(ids.__getitem__, codes)))
            size, at = size + len(out[-1]), end
            if size >= SENT_BYTES or first + len(out) == len(ends):
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, len(out)).cast(id_type), pa.array(out, pa.binary())], names)
                first, out, size = first + len(out), [], 0
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id_col`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    One row per input row, repeated rows and null ids included. A null text
    counts as empty and has no tokens. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = docs.schema["key"].dataType
    packed = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("keys", T.ArrayType(key)),
        T.StructField("counts", T.ArrayType(T.IntegerType())), T.StructField("codes", T.BinaryType()),
        T.StructField("groups", T.BinaryType()), T.StructField("pieces", T.ArrayType(T.BinaryType()))])
    folder = work_dir(spark, "bpe-blocks")
    docs.mapInArrow(_number_pieces(to_arrow_type(key), to_arrow_schema(packed), block_chars), packed) \
        .write.option("compression", "zstd").parquet(folder)
    pieces = (spark.read.schema(packed).parquet(folder)
              .select("block", F.input_file_name().alias("file"), F.posexplode("pieces").alias("piece_group", "pieces"))
              .repartition("piece_group")
              .mapInArrow(_encode_pieces(spark.sparkContext.broadcast(ranks), pattern),
                          "block long, file string, piece_group int, ids binary"))
    out = T.StructType([T.StructField(id_col, key), T.StructField("ids", T.BinaryType())])
    return pieces.groupBy("block").applyInArrow(_reassemble([id_col, "ids"], to_arrow_type(key)), out)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of ``ids_col`` stand for; null ids give null.

    The table of token bytes has one entry per vocabulary entry, whatever the corpus.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    table = encoded.sparkSession.sparkContext.broadcast(table)
    schema = T.StructType([f for f in encoded.schema if f.name != to] + [T.StructField(to, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = table.value.__getitem__
        for part in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            texts = [None if v is None else b"".join(map(look_up, np.frombuffer(v, "<u4").tolist()))
                     for v in part.column(ids_col).to_pylist()]
            keep = [n for n in part.schema.names if n != to]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in keep), pa.array(texts, pa.binary())],
                                             [*keep, to])
    return encoded.mapInArrow(run, schema)


def corpus_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and SHA-256 of its token ids and of the text decoded from them."""
    return tokens_with_digests(spark.read.parquet(table_path(sf_dir, "documents"))).drop("ids")


def tokens_with_digests(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """As ``corpus_token_digests``, for given documents, with the token ids themselves as in ``encode``."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode(encode(docs, ranks, block_chars=block_chars), ranks).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
