"""Vectorised word and shingle hashing over batches of texts.

A word is a maximal run of digits, letters and non-ASCII characters; the
letters A-Z count as lower case. UTF-8 encodes every non-ASCII character in
bytes of 0x80 and above, so words can be found on bytes, without decoding.
All functions work on numpy arrays inside a Spark task and keep their memory
in proportion to one chunk of text (:func:`chunks`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SLICE_BYTES = 1 << 18
FILTER_BITS = 24  # a filter of hashes has this many bits in all: 2 MB

_CODES = np.arange(256, dtype=np.uint8)
IS_WORD = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x41) & (_CODES <= 0x5A)) \
    | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all input bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = np.where(IS_WORD, mix(LOWER.astype(np.uint64) + np.uint64(1)), np.uint64(0))
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def passes(mask: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that a filter was made of."""
    bits = hashes >> np.uint64(64 - FILTER_BITS)
    return (mask[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


@dataclass
class Words:
    """Words of a chunk: text number, byte range in ``data`` and hash of each."""

    n_texts: int
    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column without gaps, and the offset of each text; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a string column into runs of whole texts of about ``limit`` bytes: (first row, texts)."""
    _, offsets = raw(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, column.slice(first, last - first)
        first = last


def words(column: pa.Array) -> Words:
    """All words of the given texts, in order. Bytes are handled in slices, so that a long text takes little more memory."""
    data, offsets = raw(column)
    size = len(data)
    slices = [(low, min(low + SLICE_BYTES, size)) for low in range(0, size, SLICE_BYTES)]
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high in slices:
        mask = IS_WORD[data[max(low - 1, 0):high + 1]]
        mask = np.pad(mask, (int(low == 0), int(high == size)))  # one byte more on either side
        cut = np.zeros(high - low + 1, bool)
        cut[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")] - low] = True
        # texts lie next to each other: a word ends with its text
        starts.append(np.flatnonzero(mask[1:-1] & (~mask[:-2] | cut[:-1])) + low)
        ends.append(np.flatnonzero(mask[1:-1] & (~mask[2:] | cut[1:])) + low + 1)
    start, end = np.concatenate(starts), np.concatenate(ends)
    total = (end - start).astype(np.uint64)
    for low, high in slices:
        first, last = np.searchsorted(end, low, "right"), np.searchsorted(start, high)
        if first < last:
            inside = np.maximum(start[first:last], low)
            origin = np.repeat(start[first:last], np.diff(np.append(inside, high)))
            place = np.arange(inside[0], high) - origin
            value = _BYTE_VALUE[data[inside[0]:high]] * _POWERS[place & 0xFFFF]
            total[first:last] += np.add.reduceat(value, inside - inside[0])
    return Words(len(column), data, offsets, np.searchsorted(offsets, start, "right") - 1, start, end, mix(total))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``n`` words within one text: (index of the first word, hash of the run)."""
    size = len(found.hash) - n + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.text[:size] == found.text[n - 1:])
    total = np.zeros(size, np.uint64)
    for j in range(n):
        total += found.hash[j:size + j] * _POWERS[j]
    return first, mix(total[first])


def shingle_sets(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of every text: (text, hash), ordered by both.

    A text of fewer words, but not none, has one shingle made of all of them.
    """
    first, hashes = ngrams(found, n)
    text = found.text[first]
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        begin = np.searchsorted(found.text, short)
        whole = np.zeros(len(short), np.uint64)
        for j in range(int(counts[short].max())):
            some = counts[short] > j
            whole[some] += found.hash[begin[some] + j] * _POWERS[j + 1]
        text, hashes = np.concatenate((text, short)), np.concatenate((hashes, mix(whole)))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
