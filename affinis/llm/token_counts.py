"""Counting the tokens of texts without producing any.

Byte-pair merging starts from a word's symbols and joins two neighbours at a
time, so a word has as many tokens as it had symbols, less one for each merge.
The merges are found with a heap of adjacent pairs, lowest rank first, over a
linked list of symbols: a word of n symbols takes n log n steps, however long.

Each worker process remembers the counts of the words and pieces it has met, up
to a fixed number. White space must separate words for the tokenizer, too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from affinis.sources.tables import table_path

#: Words, and pieces of words, that a worker process remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters of the longest word that is remembered.
REMEMBERED_CHARS = 100
#: Tokens from which on a document does not fit into the usual training window.
LIMIT = 2048

#: Marks that often follow a word.
MARKS = ".,;:!?"
_NO_SPACE = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to tokenizers
_ASCII_SPACE = re.compile("[ \t-\r]+")
_counters: dict[int, TokenCounter] = {}


class TokenCounter:
    """Counts tokens as the tokenizers library gives them for a BPE tokenizer's JSON text.

    Strings of added tokens count as one token each wherever they stand in a text.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, added = spec["model"], spec["added_tokens"]
        unsupported = [k for k in ("unk_token", "dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
                       if model.get(k)]
        unsupported += [k for t in added for k in ("single_word", "lstrip", "rstrip", "normalized") if t[k]]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(f"only plain BPE models can be counted; this one has {model['type']}, {unsupported}")
        library = Tokenizer.from_str(tokenizer)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._pieces = library.pre_tokenizer.pre_tokenize_str
        self._suffix = model.get("end_of_word_suffix") or ""
        self._vocab = vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: by left symbol, the right symbols that it merges with and each merge's rank
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._made = [vocab[left + right] for left, right in pairs]
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, contents))) if contents else None
        self._words: dict[str, int] = {}
        self._known: dict[str, int] = {}
        self._letters = self._probe()
        self._simple = re.compile(f"([{''.join(map(chr, self._letters))}]+)([{MARKS}]*)") if self._letters else None

    def _split(self, text: str) -> list[str]:
        return [piece for piece, _ in self._pieces(self._normalize(text))]

    def _probe(self) -> dict[int, str]:
        """Latin letters that this tokenizer keeps within a word, and what it turns each into.

        A word of such letters is one piece, which spares it the library's slower way.
        """
        if any(self._split("x" + mark) != ["x", *self._split(mark)] for mark in MARKS):
            return {}
        split = {c: self._split(f"x{c}x") for c in map(chr, range(0x250)) if c.isalpha()}
        return {ord(c): own[0][1:-1] for c, own in split.items() if len(own) == 1 and own[0][0] == own[0][-1] == "x"}

    def _merges(self, symbols: list[int]) -> int:
        """How many merges a piece's symbols go through."""
        ranks, made, end = self._ranks, self._made, len(symbols)
        heap = [rank << 32 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks[a].get(b)) is not None]
        if not heap:
            return 0
        heapify(heap)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        merges = 0
        while heap:
            rank, left = divmod(heappop(heap), 1 << 32)
            right = after[left]
            if right == end or ranks[symbols[left]].get(symbols[right]) != rank:
                continue  # one of the two has been merged with another symbol since
            merges += 1
            symbols[left] = symbol = made[rank]
            symbols[right] = -1  # the last symbol's table is empty, so what was merged away merges no more
            after[left] = right = after[right]
            before[right] = left
            if right < end and (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, rank << 32 | left)
            left = before[left]
            if left >= 0 and (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, rank << 32 | left)
        return merges

    def _piece(self, piece: str) -> int:
        own = self._known.get(piece)
        if own is None:
            symbols = [*piece[:-1], piece[-1] + self._suffix]
            symbols = [self._vocab[s] for s in symbols if s in self._vocab]  # without an unknown token, others vanish
            own = len(symbols) - self._merges(symbols)
            if len(piece) <= REMEMBERED_CHARS:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[piece] = own
        return own

    def _word(self, word: str) -> int:
        if self._simple and (found := self._simple.fullmatch(word)):
            letters, marks = found.groups()
            total = self._piece(letters.translate(self._letters)) + (self._word(marks) if marks else 0)
        else:
            total = sum(map(self._piece, self._split(word)))
        if len(word) <= REMEMBERED_CHARS:
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            self._words[word] = total
        return total

    def count(self, text: str) -> int:
        """The number of tokens of one text."""
        total = 0
        if self._added and self._added.search(text):
            total = len(self._added.findall(text))
            text = self._added.sub(" ", text)
        words = _ASCII_SPACE.split(text) if _NO_SPACE.search(text) else text.split()
        found = list(map(self._words.get, words))
        if None in found:
            new = {word: self._word(word) for word in {word for word, own in zip(words, found) if own is None}}
            found = [new[word] if own is None else own for word, own in zip(words, found)]
        return total + sum(found)


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id_col``, ``n_bytes`` (of its text in UTF-8) and ``n_tokens``.

    ``tokenizer`` is the content of a BPE tokenizer's JSON file. Texts are
    counted whole, without begin or end tokens. A null text counts as empty, and
    repeated rows stay repeated. Other columns play no part, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _counters:
            _counters[key] = TokenCounter(shared.value)
        count = _counters[key].count
        for batch in batches:
            counts = [count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             [id_col, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col), size.alias("n_bytes"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the training window."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return token_counts(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > LIMIT)
