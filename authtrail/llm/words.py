"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (space, tab to carriage
return). ASCII letters are compared without case; all other characters as they are.
Words and word n-grams are represented by 64-bit hashes, so a batch of texts is handled
by a few numpy passes over its bytes instead of a Python loop over its words.

Two different words (or n-grams) get equal hashes with a chance of about 2**-56 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 18

_BASE = pow(0x9E3779B97F4A7C15, 3, 1 << 64) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the table is kept and grown when needed."""
    table = _powers[base]
    if len(table) < size:
        table = np.full(1 << int(size - 1).bit_length(), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about CHUNK_BYTES.

    Yields the first row's number, the bytes of the run's texts one after another, and the
    position where each text starts, with the end of the last one. A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(starts, int(starts[row]) + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield row, data[starts[row]:starts[last]], (starts[row:last + 1] - starts[row]).astype(np.int64)
        row = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of its first word."""
    inside = _IS_WORD[data]
    size = len(data)
    before = np.zeros(size + 1, bool)
    before[1:] = inside
    cuts = bounds[bounds < size]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(size + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word. A long text is hashed in runs of words of about CHUNK_BYTES."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, "right")))
        size = int(ends[last - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[low:low + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        begin = starts[first:last] - low
        hashes[first:last] = mix((sums[ends[first:last] - low] - sums[begin]) * _power_table(_INVERSE, size)[begin])
        first = last
    return hashes


def hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; one for all words together if they are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - size + 1 + k]
    return mix(total)


def hashed_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of every text of a string column."""
    for row, data, bounds in text_chunks(column):
        starts, ends, first = word_bounds(data, bounds)
        hashes = hash_words(data, starts, ends)
        for i in range(len(bounds) - 1):
            yield row + i, hashes[first[i]:first[i + 1]]


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct n-gram hashes of a text in ascending order."""
    return np.unique(hash_ngrams(words, size))
