"""N-gram models of bytes as automata.

A model's states are the contexts that its n-grams have, of up to three bytes.
A state has an arc for each byte seen after it; for any other byte the reader
fails over to the next shorter context, at the price of an escape. The failure
arcs are followed when the model is built, so reading a text takes one step for
each byte, from left to right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: What a text's first bytes are read after.
START = b"\n\n\n"
#: Seen n-grams give this much of their count to the escape.
DISCOUNT = 0.5
#: N-grams rarer than one in this many are left to the shorter contexts, so a
#: model has at most this many of each length.
RAREST = 1 << 16
LANE_BYTES = 2048


def count_grams(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of four bytes that texts end in at each of their
    bytes (as 32-bit integers), and how often each occurs."""
    parts = [START + text for text in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
    codes = data.copy()
    for k in range(1, ORDER):
        codes[k:] |= data[:-k] << np.uint32(8 * k)
    first = np.ones(len(data), dtype=bool)
    begins = np.cumsum([0, *map(len, parts)])[:-1]
    for k in range(len(START)):
        first[begins + k] = False
    return np.unique(codes[first], return_counts=True)


def gram_rows(label: int, texts: Iterable[bytes]) -> pa.RecordBatch:
    """The counts of :func:`count_grams` as rows for :func:`learn`."""
    codes, counts = count_grams(texts)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(codes), label, dtype=np.int32)), pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))],
        ["label", "code", "count"])


GRAM_SCHEMA = "label int, code long, count long"


def learn(grams: DataFrame, labels: int = 1) -> ByteModel:
    """A model with one set of probabilities for each label, from counted
    n-grams (``label``, ``code``, ``count``; the same n-gram may come again)."""
    lengths = F.explode(F.array(*(F.struct(F.lit(k).alias("length"), F.lit((1 << 8 * k) - 1).alias("mask")) for k in range(1, ORDER + 1))))
    sums = (grams.groupBy("label", "code").agg(F.sum("count").alias("count")).withColumn("of", lengths)
            .groupBy("label", "of.length", F.col("code").bitwiseAND(F.col("of.mask")).alias("code")).agg(F.sum("count").alias("count")))
    totals = {row["label"]: row["total"] for row in sums.where("length = 1").groupBy("label").agg(F.sum("count").alias("total")).collect()}
    if not totals:
        return ByteModel([], labels)
    least = F.create_map(*(F.lit(x) for label, total in totals.items() for x in (label, total / RAREST)))
    context = ["label", "length", F.shiftright("code", 8).alias("context")]
    kept = sums.where(F.col("count") >= least[F.col("label")]).withColumn("context", F.shiftright("code", 8))
    rows = kept.join(sums.groupBy(*context).agg(F.sum("count").alias("total")), ["label", "length", "context"])
    return ByteModel(rows.select("label", "length", "code", "count", "total").collect(), labels)


class ByteModel:
    """Costs in bits of each byte after each context, for each label."""

    def __init__(self, grams: Sequence[tuple[int, int, int, int, int]], labels: int):
        """``grams``: label, length, code and count of each n-gram, and the
        count of its context, with any byte after it."""
        table = np.array([tuple(g) for g in grams], dtype=np.int64).reshape(-1, 5)
        known = np.unique([*table[table[:, 1] == 1, 2], *START])
        self.symbol = np.zeros(256, dtype=np.int64)  # 0: all other bytes
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 1
        weight = np.ones(self.width)
        weight[0] = 256 - len(known)

        self.contexts, chances = [], []
        shorter = np.full((1, self.width, labels), 1 / 256)
        for length in range(1, ORDER + 1):
            own = table[table[:, 1] == length]
            contexts = np.unique(own[:, 2] >> 8) if length > 1 else np.zeros(1, dtype=np.int64)
            if length > 1:
                shorter = chances[-1][self._find(length - 2, contexts & ((1 << 8 * (length - 2)) - 1))]
            counts = np.zeros((len(contexts), self.width, labels))
            counts[np.searchsorted(contexts, own[:, 2] >> 8), self.symbol[own[:, 2] & 255], own[:, 0]] = own[:, 3]
            total = np.zeros((len(contexts), 1, labels))
            total[np.searchsorted(contexts, own[:, 2] >> 8), 0, own[:, 0]] = own[:, 4]
            self.contexts.append(contexts)
            chances.append(_smoothed(counts, total, shorter, weight))
        self.costs = -np.log2(np.concatenate(chances)).astype(np.float32).reshape(-1, labels)
        self.next = self._arcs(known).ravel()
        self.start = 0
        for byte in START:
            self.start = self.next[self.start * self.width + self.symbol[byte]]

    def _find(self, length: int, codes: np.ndarray) -> np.ndarray:
        """Where contexts of a length stand among the known ones; -1 if not."""
        known = self.contexts[length]
        if not len(known):
            return np.full(codes.shape, -1)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return np.where(known[at] == codes, at, -1)

    def _arcs(self, known: np.ndarray) -> np.ndarray:
        """The state after each state and symbol: the longest context that the text then ends in."""
        first = np.cumsum([0, *map(len, self.contexts)])
        arcs = np.zeros((first[-1], self.width), dtype=np.int64)
        for length, contexts in enumerate(self.contexts):
            codes = contexts[:, None] << 8 | known[None, :]
            after = np.zeros(codes.shape, dtype=np.int64)
            for longest in range(1, min(length + 1, ORDER - 1) + 1):
                found = self._find(longest, codes & ((1 << 8 * longest) - 1))
                after = np.where(found >= 0, found + first[longest], after)
            arcs[first[length]:first[length + 1], 1:] = after
        return arcs

    def bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """The exact code length of each text under each label.

        Many texts are read side by side; long ones in stretches, each begun in
        the state that the bytes before it lead to.
        """
        symbols = self.symbol[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        lanes = -(-sizes // LANE_BYTES)
        owner = np.repeat(np.arange(len(texts)), lanes)
        skipped = (np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE_BYTES
        begin = (np.cumsum(sizes) - sizes)[owner] + skipped
        length = np.minimum(sizes[owner] - skipped, LANE_BYTES)
        order = np.argsort(-length, kind="stable")
        owner, begin, length, skipped = owner[order], begin[order], length[order], skipped[order]

        state = np.full(len(owner), self.start)
        later = np.flatnonzero(skipped)
        state[later] = 0
        for back in range(ORDER - 1, 0, -1):
            state[later] = self.next[state[later] * self.width + symbols[begin[later] - back]]
        total = np.zeros((len(owner), self.costs.shape[1]))
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for step, count in enumerate(active):
            arc = state[:count] * self.width + symbols[begin[:count] + step]
            total[:count] += self.costs[arc]
            state[:count] = self.next[arc]
        found = np.zeros((len(texts), total.shape[1]))
        np.add.at(found, owner, total)
        return found


def _smoothed(counts: np.ndarray, total: np.ndarray, shorter: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Chances after each context: discounted counts for the bytes that have an
    arc, and for the others what the shorter context says, scaled to the rest."""
    seen, some = counts > 0, np.maximum(total, 1)
    escape = 1 - (np.where(seen, counts - DISCOUNT, 0) / some).sum(axis=1, keepdims=True)
    others = (shorter * weight[None, :, None] * ~seen).sum(axis=1, keepdims=True)
    left = others > 1e-12
    chance = np.where(seen, (counts - DISCOUNT) / some / np.where(left, 1, 1 - escape), shorter * escape / np.where(left, others, 1))
    return np.where(total > 0, chance, shorter)
