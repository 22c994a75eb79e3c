import os

import pytest
from tokenizers import Tokenizer

from affinis.llm import token_counts

#: Made-up odd texts: nulls, special-token strings, marks, contractions, scripts, control characters, long words.
TEXTS = [None, "", "  ", "Hello, World!! it's o'clock. A.B, x.", "a<|endoftext|>b <|startoftext|><|endoftext|", "CAMİ. İ",
         "ÉCOLE école. ΟΔΟΣ straße!", "a\x1cb \x85c　d\xa0e", "é ́x 12,5. 漢字。ok", "...", "don't!! 've's",
         "ab" * 30000, "long " * 9000, "éa ῿\U0001f600"]


@pytest.fixture(scope="module")
def tokenizer(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer)


def expected(library, text):
    text = text or ""
    return len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)


def test_odd_texts_repeated_rows_and_clashing_columns(spark, tokenizer, library):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 7, "x"), (0, None, 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, _text string")
    got = sorted(map(tuple, token_counts.token_counts(docs, tokenizer).collect()), key=str)
    assert got == sorted(((i, *expected(library, t)) for i, t, _, _ in rows), key=str)
    assert token_counts.token_counts(docs.where("false"), tokenizer).count() == 0


def test_every_character_and_forgotten_words(tokenizer, library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    counter = token_counts.TokenCounter(tokenizer)
    for start in range(0, 0x30000, 0x800):
        if start != 0xD800:
            text = "".join(f"{chr(c)}x {chr(c)}" for c in range(start, start + 0x800))
            assert counter.count(text) == expected(library, text)[1], hex(start)


def test_other_models_are_refused(tokenizer):
    with pytest.raises(ValueError, match="plain BPE"):
        token_counts.TokenCounter(tokenizer.replace('"unk_token": null', '"unk_token": "<unk>"')
                                  .replace('"unk_token":null', '"unk_token":"<unk>"'))


def test_whole_table(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    counts = library.encode_batch([r.text or "" for r in docs], add_special_tokens=False)
    want = {r.doc_id: (len((r.text or "").encode()), len(c.ids), len(c.ids) > 2048) for r, c in zip(docs, counts)}
    assert {r[0]: tuple(r)[1:] for r in token_counts.document_lengths(spark, sf0001).collect()} == want
