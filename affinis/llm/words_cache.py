"""Encoding texts with a word-level tokenizer, remembering the words seen.

For tokenizers that drop white space and never join characters across it, a
text's ids are those of its words. Most of a corpus repeats the same words, so
each worker process keeps the ids of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words that a worker process remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Texts whose new words are encoded together.
TOGETHER = 256
#: New words that are encoded as one text.
JOINED = 128

_SPACE = re.compile("[ \t-\r]+")
_tokenizers: dict[int, tuple] = {}


def _split_word(word: str) -> tuple[str, str]:
    """A word of letters and its closing marks; both have ids of their own.

    Some letters end in an accent of their own once they are in lower case, which
    then belongs with the marks. Such words stay whole.
    """
    core = word.rstrip(".,!?;:")
    if core == word or not core.isalpha() or not core.lower().isalpha():
        core = word
    return (core.lower() if core.isascii() else core), word[len(core):]


def encode_texts(tokenizer: str, texts: pa.Array) -> Iterator[bytes]:
    """The ids of every text as little-endian unsigned 32-bit integers; null counts as empty.

    ``tokenizer`` is the content of its JSON file.
    """
    state = _tokenizers.get(hash(tokenizer))
    if state is None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        encoder = Tokenizer.from_str(tokenizer)
        encoder.encode_special_tokens = True  # their strings in a text are ordinary text
        ends_word = np.array([(encoder.id_to_token(i) or "").endswith("</w>") for i in range(encoder.get_vocab_size())])
        state = _tokenizers[hash(tokenizer)] = (encoder, ends_word, {"": b""})
    encoder, ends_word, known = state

    def learn(words: list[str]) -> None:
        # A word of letters ends with its only word-ending token, so many are encoded as one text.
        letters = [w for w in words if w.isalpha()]
        lines = [letters[i:i + JOINED] for i in range(0, len(letters), JOINED)]
        alone = [w for w in words if not w.isalpha()]
        for line, own in zip(lines, encoder.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(own.ids, "<u4")
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) != len(line) or ends[-1] != len(ids):
                alone += line
                continue
            data, last = ids.tobytes(), 0
            for word, end in zip(line, (4 * ends).tolist()):
                known[word] = data[last:end]
                last = end
        for word, own in zip(alone, encoder.encode_batch_fast(alone, add_special_tokens=False)):
            known[word] = np.array(own.ids, "<u4").tobytes()

    for at in range(0, len(texts), TOGETHER):
        split = [_SPACE.split(t) if t else [] for t in texts.slice(at, TOGETHER).to_pylist()]
        new = {w for words in split for w in words if w not in known}
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            known[""] = b""
            new = {w for words in split for w in words if w}
        parts = {w: _split_word(w) for w in new}
        learn([p for p in {p for pair in parts.values() for p in pair} if p not in known])
        for word, (core, marks) in parts.items():
            known[word] = known[core] + known[marks]
        for words in split:
            yield b"".join(map(known.__getitem__, words))
