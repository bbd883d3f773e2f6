"""Word-aligned packing of integers: Simple-8b.

Each 64-bit word holds a 4-bit selector and 60 bits of payload; the selector
says how many values of which width share the payload. Values start a fresh
word every ``BLOCK`` values and the word index of each block is kept, so blocks
decode independently and all at once. Values of more than 60 bits are escaped:
their payload points into a list of plain 64-bit values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 256
#: Selector k packs COUNTS[k] values of WIDTHS[k] bits each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14


@dataclass
class Packed:
    """Packed values, the first word of each block, and escaped values."""

    size: int
    words: np.ndarray
    blocks: np.ndarray
    escaped: np.ndarray


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    if not len(values) or values.max() < 1 << 53:
        return np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    high = values >> np.uint64(32)
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], low).astype(np.uint8)


def _selectors(widths: np.ndarray) -> np.ndarray:
    """Per position, the selector that packs most of the values from there on."""
    best = np.full(len(widths), ESCAPE, np.uint8)
    window, reach = widths, 1
    for selector in range(ESCAPE - 1, -1, -1):
        while reach < COUNTS[selector]:  # widest of the next `reach` values
            step = min(reach, COUNTS[selector] - reach)
            shifted = np.zeros_like(window)
            shifted[: len(window) - step] = window[step:]
            window, reach = np.maximum(window, shifted), reach + step
        best[window <= WIDTHS[selector]] = selector
    return best


def encode(values: np.ndarray) -> Packed:
    """Pack unsigned integers of up to 64 bits."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    starts = np.arange(0, n, BLOCK)
    padded = np.zeros((len(starts), BLOCK + 60), np.uint64)  # zeros pad the last word of a block
    inside = np.arange(BLOCK) < (n - starts)[:, None]
    padded[:, :BLOCK][inside] = values
    flat = padded.ravel()
    best = _selectors(_bits(flat))
    base = np.arange(len(starts)) * padded.shape[1]
    ends = base + np.minimum(BLOCK, n - starts)
    at, block, found = base.copy(), np.arange(len(starts)), []
    while len(at):  # the next word of every unfinished block
        found.append((block, at))
        at = at + COUNTS[best[at]]
        open_ = at < ends[block]
        at, block = at[open_], block[open_]
    blocks = np.concatenate([b for b, _ in found]) if found else np.zeros(0, np.int64)
    places = np.sort(np.concatenate([p for _, p in found])) if found else np.zeros(0, np.int64)
    used = best[places]
    words = used.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(used):
        own = np.flatnonzero(used == selector)
        if selector == ESCAPE:
            escaped = flat[places[own]]
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        for k in range(COUNTS[selector]):
            words[own] |= flat[places[own] + k] << np.uint64(k * WIDTHS[selector])
    if ESCAPE not in used:
        escaped = np.zeros(0, np.uint64)
    per_block = np.bincount(blocks, minlength=len(starts))
    return Packed(n, words, np.cumsum(per_block) - per_block, escaped)


def decode(packed: Packed) -> np.ndarray:
    """The values that :func:`encode` packed."""
    words = np.asarray(packed.words, np.uint64)
    values = np.zeros(packed.size + 60, np.uint64)
    if not packed.size:
        return values[:0]
    used = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[used]
    block = np.repeat(np.arange(len(packed.blocks)), np.diff(np.append(packed.blocks, len(words))))
    before = np.cumsum(counts) - counts
    places = block * BLOCK + before - before[packed.blocks][block]
    ends = np.minimum((block + 1) * BLOCK, packed.size)
    for selector in np.unique(used):
        own = np.flatnonzero(used == selector)
        payload = words[own] & np.uint64((1 << 60) - 1)
        if selector == ESCAPE:
            values[places[own]] = packed.escaped[payload.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            inside = places[own] + k < ends[own]
            values[places[own][inside] + k] = (payload[inside] >> np.uint64(k * WIDTHS[selector])) & mask
    return values[: packed.size]
