"""Vectorised word scanning and rolling hashes over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so texts are
scanned as bytes, without decoding, and word hashes come from one prefix sum
per block instead of one Python call per word.

Hashes are polynomials modulo 2**64 over random byte values, with a final
mixing step. They depend only on the bytes, so every task and every run agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20     # texts are scanned in blocks of whole documents of about this size
_WINDOW = 1 << 20         # values per prefix sum, which bounds the temporary arrays

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]

# Odd multipliers of the polynomials: one for bytes in words, two for words in sequences.
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class WordBlock(NamedTuple):
    """The words of consecutive rows: ``row`` counts from the first row of the column."""
    first_row: int
    end_row: int
    data: np.ndarray      # all bytes of the column
    edge: np.ndarray      # byte offsets into data where the rows start, and the last one ends
    row: np.ndarray       # of each word
    start: np.ndarray     # byte offsets into data
    end: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a fixed 64-bit permutation)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a base and of its inverse modulo 2**64."""
    known = _POWERS.get(which)
    if known is None or len(known[0]) < n:
        size = max(n, _WINDOW + 1)
        both = []
        for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        known = (both[0], both[1])
        if size <= 4 * _WINDOW:
            _POWERS[which] = known
    return known


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, which: int,
               table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span; starts and ends must ascend."""
    out = np.empty(len(start), dtype=np.uint64)
    lo = 0
    while lo < len(start):
        first = int(start[lo])
        hi = max(lo + 1, int(np.searchsorted(end, first + _WINDOW, side="right")))
        n = int(end[hi - 1]) - first
        power, inverse = _powers(which, n + 1)
        part = values[first:first + n]
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((part if table is None else table[part]) * power[:n], out=total[1:])
        s, e = start[lo:hi] - first, end[lo:hi] - first
        out[lo:hi] = (total[e] - total[s]) * inverse[s]
        lo = hi
    return mix(out)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    return (np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)), offsets


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of byte spans; ``fold_case`` takes A-Z like a-z."""
    return hash_spans(data, start, end, 0, _FOLDED if fold_case else _VALUES)


def word_blocks(texts: pa.Array) -> Iterator[WordBlock]:
    """Words of a text column in blocks of whole rows; NULL counts as an empty text."""
    if not len(texts):
        return
    data, offsets = _bytes_of(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        base = int(offsets[row])
        space = _SPACE[data[base:int(offsets[stop])]]
        edge = np.zeros(len(space) + 1, dtype=bool)
        edge[offsets[row:stop + 1] - base] = True
        # A word starts where the byte before is white space or belongs to another row.
        before = np.ones(len(space) + 1, dtype=bool)
        before[1:] = space
        after = np.ones(len(space) + 1, dtype=bool)
        after[:-1] = space
        start = np.flatnonzero((before | edge)[:-1] & ~space) + base
        end = np.flatnonzero((after | edge)[1:] & ~space) + 1 + base
        edges = offsets[row:stop + 1]
        rows = np.repeat(np.arange(row, stop), np.diff(np.searchsorted(start, edges)))
        yield WordBlock(row, stop, data, edges, rows, start, end)
        row = stop


def window_starts(block: WordBlock, size: int) -> np.ndarray:
    """Indexes of the words at which ``size`` words of one row start."""
    at = np.arange(max(0, len(block.row) - size + 1))
    return at[block.row[at] == block.row[at + size - 1]]


def first_words(block: WordBlock) -> np.ndarray:
    """Index in the block of each row's first word, and one past the last row's words."""
    return np.searchsorted(block.start, block.edge)
