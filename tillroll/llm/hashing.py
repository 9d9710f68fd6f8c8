"""Hashes of words and shingles of whole texts, vectorised over Arrow batches.

A word is a run of characters other than the space, tab and the line breaks
from U+000A to U+000D. All work happens on the UTF-8 bytes, in blocks cut
between words, so memory follows the block and not the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE_VALUE = np.arange(1, 257, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] += np.uint64(32)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _BASE
    return h ^ (h >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(
        np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x, np.uint64))])
        for x in (_BASE, inverse)
    )


def _block_words(data: np.ndarray, cuts: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a block; ``cuts``: further places where a text begins."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    first[cuts] |= inside[1:-1][cuts]
    last[cuts[cuts > 0] - 1] |= inside[1:-1][cuts[cuts > 0] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * power[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start]), start


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text i has words ``bounds[i]`` to ``bounds[i + 1]``.

    A null text has no words. ``lower`` folds A-Z, and no other letters.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not (spaces := np.flatnonzero(_IS_SPACE[data[end : end + 4096]])).size:
            end = min(end + 4096, len(data))
        end += int(spaces[0]) if end < len(data) else 0
        cuts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        h, start = _block_words(data[at:end], cuts, lower)
        hashes.append(h)
        starts.append(start + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes, or of one text where it is longer."""
    sizes = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size)))
        yield texts.slice(at, end - at)
        at = end


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` lower-cased words.

    A text with fewer words has one shingle, its whole sequence; one without
    words, or a null text, has none.
    """
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for part in slices(texts):
        words, bounds = word_hashes(part, lower=True)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i, factor in enumerate(factors):
            runs += words[i : i + len(runs)] * factor
        runs = mixed(runs)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= size:
                run = np.sort(runs[start : end - size + 1])
                keep = np.ones(len(run), bool)
                np.not_equal(run[1:], run[:-1], out=keep[1:])
                yield run[keep]
            elif end > start:
                short = (words[start:end] * factors[: end - start]).sum(keepdims=True)
                yield mixed(short ^ np.uint64(end - start))
            else:
                yield np.zeros(0, np.uint64)
