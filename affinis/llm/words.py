"""Word hashes of whole Arrow text columns, computed with numpy on UTF-8 bytes.

A word is a run of "word bytes"; which bytes those are is a 256-entry table.
Words get 64-bit hashes, shingles are mixed from the hashes of their words.
Texts are handled in slices of about ``SLICE_BYTES``, so memory follows the
slice (or one single longer text), never the column.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so invertible modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_ALL = np.arange(256)
#: Everything but ASCII white space (tab to carriage return, and space).
NON_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = (((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A))
                | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80))
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` owns ``first[i]:first[i + 1]``."""

    row: int            # index of the slice's first text in the column
    first: np.ndarray   # len(texts) + 1 offsets into the arrays below
    hashes: np.ndarray  # uint64, of the lower-cased (A-Z) word
    start: np.ndarray   # byte positions within the word's own text
    end: np.ndarray
    section: np.ndarray | None = None  # ascending; equal for words of a text with no break between them


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def _slice(data: np.ndarray, offsets: np.ndarray, row: int, word_bytes: np.ndarray, breaks: np.ndarray | None) -> Words:
    base = offsets[0]
    data, offsets = data[base:offsets[-1]], offsets - base
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word never runs on into the next text
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
    opens[cuts] = closes[cuts] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])
    first = np.searchsorted(start, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    section = None
    if breaks is not None:
        section = np.cumsum(breaks[data])[start] + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(row, first, hashes, start - shift, end - shift, section)


def words_of(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray,
             breaks: np.ndarray | None = None) -> Iterator[Words]:
    """The words of every text, slice by slice; a null text has no words.

    ``breaks``, also a 256-entry table, marks bytes that part words into sections.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield _slice(data, offsets[row:stop + 1], row, word_bytes, breaks)
        row = stop


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes (sorted) of all runs of ``size`` words of one text.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(size, len(hashes))))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, in order."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = (total + hashes[i:i + count]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)
