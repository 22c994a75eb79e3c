import io
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from affinis.llm import token_files, words_cache

#: Made-up odd texts: nulls, special-token strings, marks, contractions, scripts and control characters.
TEXTS = [None, "", "  ", "Hello, World!! it's o'clock. A.B, x.", "<|endoftext|> <|startoftext|>", "ÉCOLE école. ΟΔΟΣ, İx.", "CAMİ. CUMHURİYETİ, İ!",
         "a\x1cb \x85c　d\xa0e", "é ́x 12,5. 漢字。ok", "...", "don't!! 've's", "long " * 9000]


def plain(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")


def test_ranks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 1001):
        ranks = rng.integers(0, 2 ** rng.integers(1, 33, n, dtype=np.uint64), dtype=np.uint64).astype("<u4")
        assert (token_files.unpack_ranks(*token_files.pack_ranks(ranks), n) == ranks).all()


def test_file_round_trip_over_several_blocks(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 5)
    texts = [(None, np.array([7], "<u4")), (-3, np.array([], "<u4")), (9, np.array([7, 70000, 7, 1, 1, 1], "<u4"))] * 3
    file = io.BytesIO()
    token_files.write_file(file, np.array([7, 1, 70000]), texts)
    file.seek(0)
    assert [(k, v.tolist()) for k, v in token_files.read_file(file)] == [(k, v.tolist()) for k, v in texts]


def test_files_equal_the_plain_tokenizer(spark, tokenizers_dir, tmp_path):
    ids = plain(tokenizers_dir)
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    docs = spark.createDataFrame([(100 - i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "x", 0), (100, "twice", 0)],
                                 "doc_id long, text string, key int")
    files = token_files.write_token_files(docs, tokenizer, 2, f"file://{tmp_path}/out")
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *range(89, 101), 100]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    for r in got[1:-2]:
        assert bytes(r.ids) == ids(TEXTS[100 - r.doc_id]).tobytes(), repr(TEXTS[100 - r.doc_id])[:60]
    empty = token_files.write_token_files(docs.where("false"), tokenizer, 2, f"file://{tmp_path}/none")
    assert token_files.read_token_files(empty).count() == 0


def test_forgetting_words_changes_nothing(sf0001, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(words_cache, "REMEMBERED", 500)
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    texts = pq.read_table(f"{sf0001}/documents.parquet")["text"].combine_chunks().slice(0, 60)
    ids = plain(tokenizers_dir)
    assert [b + ids("").tobytes() for b in words_cache.encode_texts(tokenizer, texts)] == \
        [ids(t).tobytes() for t in texts.to_pylist()]


def test_whole_table(spark, sf0001, tokenizers_dir):
    rows = sorted(spark.read.parquet(f"{sf0001}/documents.parquet").collect(), key=lambda r: r.doc_id)
    ids, start, want = plain(tokenizers_dir), 0, {}
    for r in rows:
        own = ids(r.text)
        want[r.doc_id] = (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert {r[0]: tuple(r)[1:] for r in token_files.corpus_token_files(spark, sf0001).collect()} == want
