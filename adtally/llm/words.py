"""Word and shingle hashes of whole Arrow text columns, computed with numpy over the raw bytes.

A word is a run of bytes other than the six ASCII white-space characters; A-Z count as a-z.  A word's
64-bit hash is a polynomial over random byte values, so all words of a batch come from one running sum.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_rng = np.random.default_rng(20_240_229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least n of them; kept for the next batch."""
    if len(_powers.get(base, ())) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of about `limit` bytes each; a longer text is a slice of its own."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, column.slice(first, min(last, len(column)) - first)
        first = min(last, len(column))


class Words(NamedTuple):
    """All words of some texts, in order."""

    hashes: np.ndarray
    cuts: np.ndarray  # where each text's words begin, and the number of words
    data: np.ndarray  # the texts' bytes
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # last byte of each word
    text_starts: np.ndarray  # first byte of each text, and the number of bytes


def find_words(texts: pa.Array, split_marks: bool = False) -> Words:
    """Hashes and places of all words.

    Null texts have no words.  split_marks: ASCII punctuation, signs and controls separate words as white space does.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    cuts = offsets - offsets[0]
    inside = ~(_IS_MARK if split_marks else _IS_SPACE)[data]
    opens = np.empty(size, bool)
    opens[0] = True
    np.logical_not(inside[:-1], out=opens[1:])
    opens[cuts[:-1][cuts[:-1] < size]] = True
    starts = np.flatnonzero(inside & opens)
    closes = np.empty(size, bool)
    closes[-1] = True
    closes[:-1] = opens[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & closes)
    sums = _BYTE_VALUES[data]
    sums *= _powers_of(_BASE, max(size, SLICE_BYTES + 1))[:size]
    np.add.accumulate(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = (sums[ends] - before) * _powers_of(_INVERSE, max(size, SLICE_BYTES + 1))[starts]
    return Words(mix(hashes), np.searchsorted(starts, cuts), data, starts, ends, cuts)


def word_hashes(texts: pa.Array, split_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    return find_words(texts, split_marks)[:2]


def shingle_hashes(words: np.ndarray, cuts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside each text, repeats included, and where each text's begin.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    counts = np.diff(cuts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_cuts = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(cuts[:-1] - out_cuts[:-1], sizes) + np.arange(out_cuts[-1])
    length = np.repeat(np.minimum(counts, width), sizes)
    hashes = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        hashes = np.where(k < length, hashes * np.uint64(_BASE) + padded[first + k], hashes)
    return mix(hashes), out_cuts


def run_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the runs words[first] .. words[last], both included."""
    n = max(len(words), 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * _powers_of(_BASE, n)[: len(words)])])
    return mix((sums[last + 1] - sums[first]) * _powers_of(_INVERSE, n)[first] + (last - first).astype(np.uint64))
