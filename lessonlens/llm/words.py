"""Words of a batch of texts, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than space and U+0009 to U+000D.
These separators are single bytes that never occur inside a longer UTF-8
sequence, so a batch of texts is cut into words without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
IS_WORD = np.ones(256, bool)
IS_WORD[list(SEPARATORS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of text worked on at a time; a longer text is taken alone and whole.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
BYTE_KEYS = _random.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a block: byte ranges, and for text i the words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(data: np.ndarray, offsets: np.ndarray,
           size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes: first text, last + 1, bytes, offsets."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, belongs: np.ndarray = IS_WORD) -> Words:
    """Words of one block: runs of bytes that belong; the end of a text ends its last word."""
    inside = belongs[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    length = words.end - words.start
    powers = np.multiply.accumulate(np.full(length.max(), _STEP, np.uint64))
    lead, size = words.start[0], len(words.data)
    place = np.zeros(size, np.int64)
    place[lead:] = np.arange(lead, size) - np.repeat(
        words.start, np.diff(np.append(words.start, size)))
    between = ~IS_WORD[words.data]
    place[between] = 0
    values = BYTE_KEYS[LOWER[words.data]] * powers[place]
    values[between] = 0
    return mix(np.add.reduceat(values, words.start) + length.astype(np.uint64))
