"""Words, lines and shingles of Arrow text batches as numpy arrays.

A word is a run of bytes other than the ASCII white space characters (space
and \\x09-\\x0D). Each word becomes one 64-bit hash, computed for a whole batch
at once from running sums over its bytes, so no Python object is made per
word. Batches are cut into slices of bounded size; only a single word or
document longer than a slice makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SHINGLE_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Word hashes of some texts; text i has hashes[offsets[i]:offsets[i + 1]].

    `starts` and `ends` are byte positions in `data`, the texts' joined bytes.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined UTF-8 bytes and the len(texts) + 1 offsets into them; NULL is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose bytes stay within limit, or that hold one text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def running_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums s and factors f such that (s[j] - s[i]) * f[i] hashes values[i:j]."""
    forward, back = _powers(max(SLICE_BYTES.bit_length(), len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[: len(values)], out=sums[1:])
    return sums, back


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """running_sums of bytes."""
    return running_sums(_BYTE_VALUES[data])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Word hashes of the texts, after lower-casing A-Z unless lower is False."""
    if lower:
        data = _LOWER[data]
    inside = ~_WHITE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts_here, ends_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1] | first[1:-1]
    ends_here[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # pieces of bounded size, cut between words
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        base = starts[at]
        sums, back = running_hash(data[base : ends[to - 1]])
        low, high = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = (sums[high] - sums[low]) * back[low]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, text by text, with their offsets.

    A text with fewer words, but at least one, has its whole sequence as one
    shingle; a text without words has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    owner = np.repeat(np.arange(len(counts)), made)
    at = np.arange(bounds[-1]) - bounds[owner] + offsets[owner]
    total = np.zeros(len(at), np.uint64)
    short = counts[owner] < size
    for k in range(size):
        term = padded[at + k] * _SHINGLE_FACTORS[k]
        term[short & (k >= counts[owner])] = 0
        total += term
    return mix(total), bounds


def distinct_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct values of each text."""
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
