"""Compressed arrays of numbers in binary columns."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """Compresses numbers, with their first bytes together, then their second ones,
    and so on. A higher ``level`` takes more time and less space."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", level).compress(data, asbytes=True) if data else b""


def unpack(column: Iterable[bytes], kind: type) -> np.ndarray:
    """The numbers of all rows, one after another."""
    parts = [np.zeros(0, dtype=kind)]
    for packed in column:
        if packed:
            data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
            parts.append(np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel())
    return np.concatenate(parts)


def spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)
