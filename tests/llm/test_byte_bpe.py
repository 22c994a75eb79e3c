import hashlib
import os

import numpy as np
import tiktoken

from affinis.llm import byte_bpe

#: Made-up odd texts: nulls, runs of white space, joined scripts, control characters.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n\nb c", "it's we'll  they're", "x\x1c y \x1cz",
         "naïve café ½ ٣٤ 漢字 😀 ok", "tab\t tab \t", "a  b 　c", "word " * 5000, "<|endoftext|>", "\x00 \x00"]


def expected(texts, folder):
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    enc = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ranks, [np.array(enc.encode_ordinary(t or ""), "<u4").tobytes() for t in texts]


def test_ids_equal_the_plain_encoder_and_decode_to_the_text(spark, tokenizers_dir):
    ranks, ids = expected(TEXTS, tokenizers_dir)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert [bytes(got[i].ids) for i in range(len(TEXTS))] == ids
    assert [bytes(got[i].decoded).decode() for i in range(len(TEXTS))] == [t or "" for t in TEXTS]


def test_repeated_rows_and_empty_table(spark, tokenizers_dir):
    ranks, _ = expected([], tokenizers_dir)
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id long, text string")
    assert byte_bpe.encode(docs, ranks).count() == 3
    assert byte_bpe.encode(docs.where("false"), ranks).count() == 0


def test_whole_table(spark, sf001, tokenizers_dir):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    _, ids = expected([r.text for r in rows], tokenizers_dir)
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256)
           for r in byte_bpe.corpus_token_digests(spark, sf001).collect()}
    assert got == {r.doc_id: (len(b) // 4, hashlib.sha256(b).hexdigest(),
                              hashlib.sha256((r.text or "").encode()).hexdigest()) for r, b in zip(rows, ids)}
