"""Words of Arrow text columns as 64-bit hashes, computed on whole batches.

A word is a run of bytes other than the six ASCII white-space characters. The
hash of a word is a sum over its bytes, so texts of any length are worked
through in blocks of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17
SLICE_BYTES = 8 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def scramble(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Splits a batch so that each part holds about ``limit`` bytes of text
    (a longer text stands alone)."""
    _, bounds = text_bytes(batch.column(column))
    part = bounds[1:] // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else np.zeros(0, dtype=np.int64)
    for a, b in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(int(a), int(b - a))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each text begins in them
    (with the end as last entry). A null text is empty."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each text's first word (with
    the number of words as last entry). ``lower`` folds A-Z."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    letters = np.where(_SPACE, np.uint64(0), _BYTE[_LOWER] if lower else _BYTE)
    for a in range(0, len(data), BLOCK):
        b = min(a + BLOCK, len(data))
        lo, hi = np.searchsorted(starts, [a, b])
        before = lo - 1 if lo and (lo == hi or starts[lo] > a) else lo
        if before == hi:
            continue
        own = starts[before:hi]
        cuts = np.maximum(own, a)
        place = np.arange(cuts[0], b) - np.repeat(own, np.diff(cuts, append=b))
        values = letters[data[cuts[0]:b]]
        if len(place) and place.max() >= len(_PLACE):
            values = values * (((place >> 12) * 2 + 1).astype(np.uint64))
        values = values * _PLACE[place & 0xFFF]
        hashes[before:hi] += np.add.reduceat(values, cuts - cuts[0])
    return scramble(hashes), np.searchsorted(starts, bounds)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` neighbouring words."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return scramble(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
