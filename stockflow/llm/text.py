"""Vectorised word splitting and hashing of Arrow text columns.

A batch of texts is one UTF-8 byte array with document offsets. Words are
runs of bytes of one class, and their 64-bit hashes come from prefix
polynomial hashes, so the cost per word is a subtraction and a product.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed at once, which bounds the tables of powers and sums.
_PIECE = 1_000_000
#: Longer words are hashed by BLAKE2: regular patterns in them can cancel out in a polynomial modulo 2**64.
_LONG_WORD = 256

#: Byte classes: 0 separates words, equal neighbours of another class join.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SPACED = np.where(WHITE, 0, 1).astype(np.uint8)
_ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
PUNCTUATED = np.where(WHITE, 0, np.where(_ALNUM, 1, 2)).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    powers = np.full(size, _BASE)
    inverses = np.full(size, _INVERSE)
    powers[0] = inverses[0] = 1
    return np.cumprod(powers, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(size).bit_length()))


@dataclass
class TextChunk:
    """Some documents of a batch: ``data`` holds their bytes back to back."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = _PIECE) -> Iterator[TextChunk]:
    """Split a text column into chunks of about ``limit`` bytes, nulls as empty.

    A document is never split, so a very long one is a chunk of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield TextChunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """``h`` with ``(h[e] - h[s]) * inverse_power[s]`` the hash of bytes s to e."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[fold_case][data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


@dataclass
class Words:
    """Words of a chunk in reading order."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # words of each document


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    long = ends - starts > _LONG_WORD
    for i in np.flatnonzero(long).tolist():
        word = data[starts[i] : ends[i]].tobytes()
        digest = hashlib.blake2b(word.lower() if fold_case else word, digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    short = np.flatnonzero(~long)
    starts, ends, first = starts[short], ends[short], 0
    while first < len(short):
        last = int(np.searchsorted(ends, starts[first] + _PIECE, "right"))
        begin, own = starts[first], slice(first, last)
        sums = prefix_hashes(data[begin : ends[last - 1]], fold_case)
        s, e = starts[own] - begin, ends[own] - begin
        hashes[short[own]] = mix((sums[e] - sums[s]) * powers(len(sums))[1][s])
        first = last
    return hashes


def words(chunk: TextChunk, classes: np.ndarray = SPACED, fold_case: bool = True) -> Words:
    """Find and hash the words of every document of a chunk."""
    n = len(chunk.data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(chunk.size, np.int64))
    kinds = classes[chunk.data]
    change = np.ones(n + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:n])
    change[chunk.offsets] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    hashes = _word_hashes(chunk.data, starts, ends, fold_case)
    counts = np.diff(np.searchsorted(starts, chunk.offsets))
    return Words(hashes, starts, ends, counts)
