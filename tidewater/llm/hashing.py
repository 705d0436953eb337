"""Words, lines and shingles of whole Arrow batches as 64-bit hashes.

Everything here is numpy over the UTF-8 bytes of a batch, so no Python object
is made per word. Two equal words always hash alike; two different ones do so
with odds of about 2**-60. Texts are hashed in blocks of about BLOCK bytes, so
memory follows the batch and not eight times the batch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
LONGEST = 1 << 12  # longer words are hashed one by one

_RANDOM = np.random.default_rng(7)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
POWERS = np.cumprod(np.full(LONGEST + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))


def separators(kind: str) -> np.ndarray:
    """For each byte, whether it parts words: 'space' (ASCII white space),
    'line' (the newline) or 'symbol' (every ASCII character but letters and digits)."""
    table = np.zeros(256, dtype=bool)
    if kind == "line":
        table[10] = True
    elif kind == "space":
        table[[32, 9, 10, 11, 12, 13]] = True
    else:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Tokens:
    """Words of a batch in text order: hash, row, and byte span in ``data``.

    ``first`` holds each row's first word number, with the total at the end.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def tokens(column: pa.Array, kind: str, lower: bool = False) -> Tokens:
    """Cut each text at the separators of ``kind``; ``lower`` folds A-Z."""
    data, offsets = text_bytes(column)
    inside = ~separators(kind)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(starts, offsets)
    codes = BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    codes[separators(kind)] = 0
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for a, b in pairwise([*np.flatnonzero(np.diff(starts // BLOCK, prepend=-1)), len(starts)]):
        base, stop = starts[a], stops[b - 1]
        if stop - base > 2 * BLOCK:  # one huge word ends the block
            stop = starts[b - 1] + 1
        begin = starts[a:b] - base
        place = np.arange(stop - base) - np.repeat(begin, np.diff(begin, append=stop - base))
        np.minimum(place, LONGEST, out=place)
        hashes[a:b] = np.add.reduceat(codes[data[base:stop]] * POWERS[place], begin)
    for i in np.flatnonzero(stops - starts > LONGEST):
        word = data[starts[i]:stops[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Tokens(mixed(hashes), rows, starts, stops, first, data, offsets)


def shingles(t: Tokens, k: int) -> np.ndarray:
    """Hash of the k words from each word on; meaningful where k words of the row are left."""
    out = np.zeros(len(t.hashes), dtype=np.uint64)
    last = len(out) - k + 1
    if last > 0:
        for j in range(k):
            out[:last] = mixed(out[:last] + t.hashes[j:last + j])
    return out


def words_left(t: Tokens) -> np.ndarray:
    """For each word, how many words of its row are left, itself included."""
    return t.first[1:][t.rows] - np.arange(len(t.rows))


def shingle_sets(t: Tokens, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct k-word shingles of each row as (row, hash), sorted; a row of
    fewer words, but not none, has its whole sequence as its only shingle."""
    full = words_left(t) >= k
    rows, values = t.rows[full], shingles(t, k)[full]
    short = np.flatnonzero((t.counts > 0) & (t.counts < k))
    whole = np.zeros(len(short), dtype=np.uint64)
    for j in range(k - 1):
        has = t.counts[short] > j
        whole[has] = mixed(whole[has] + t.hashes[t.first[short[has]] + j])
    rows, values = np.concatenate([rows, short]), np.concatenate([values, whole])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column: row i takes the next counts[i] values."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))
