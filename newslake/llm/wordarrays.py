"""Vectorised words of text columns: 64-bit word hashes of Arrow string arrays.

Documents are cut into blocks of about two megabytes, so memory stays bounded whatever
the batch size. A word's hash is a polynomial over its (case-folded) bytes, taken from
running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_random = np.random.default_rng(20240814)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z

#: Bytes that separate words: white space only, or every ASCII byte but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES, 1 << (n - 1).bit_length()) + 1
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS[size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Consecutive documents: their bytes, word hashes and where each document begins."""

    first: int
    data: np.ndarray
    byte_starts: np.ndarray  # one more than documents
    words: np.ndarray
    word_starts: np.ndarray  # one more than documents
    stems: list[np.ndarray]  # hashes of the words' first bytes, per asked length; shorter words are whole

    def __len__(self) -> int:
        return len(self.byte_starts) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and its offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(column: pa.Array, separators: np.ndarray = WHITE_SPACE, stems: tuple[int, ...] = ()) -> Iterator[Block]:
    """The documents of a column in blocks, every document whole and in order."""
    data, offsets = text_bytes(column)
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(n, max(first + 1, last))
        part = data[offsets[first]:offsets[last]]
        starts = offsets[first:last + 1] - offsets[first]
        (words, *stem_hashes), word_starts = _words(part, starts, separators, stems)
        yield Block(first, part, starts, words, word_starts, stem_hashes)
        first = last


def _words(data: np.ndarray, byte_starts: np.ndarray, separators: np.ndarray, stems: tuple[int, ...]):
    if not len(data):
        return [np.zeros(0, np.uint64)] * (1 + len(stems)), np.zeros(len(byte_starts), np.int64)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = byte_starts[:-1][byte_starts[:-1] < len(data)]
    begins[edges] = inside[edges]  # a document's first byte never continues a word
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    at, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    ends = [end, *(np.minimum(at + size, end) for size in stems)]
    return [mix((sums[e] - sums[at]) * inverse[at]) for e in ends], np.searchsorted(at, byte_starts)


_PLACE = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and where each document's begin.

    A document with fewer words has its whole word sequence as one shingle; one without
    words has none.
    """
    counts = np.diff(block.word_starts)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(starts[-1]) + np.repeat(block.word_starts[:-1] - starts[:-1], made)
    padded = np.concatenate([block.words, np.zeros(size, np.uint64)])
    short = np.repeat(counts < size, made)
    left = np.repeat(counts, made)[short]
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        word = padded[at + j]
        if j and len(left):
            word[short] = np.where(j < left, word[short], 0)
        total += word * _PLACE[j]
    return mix(total), starts
