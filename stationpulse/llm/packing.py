"""Packing token pieces into sequences of fixed length by best-fit decreasing.

Best fit depends on the pieces' lengths alone, and equal lengths are
interchangeable. So the pieces are counted by length, the few thousand counts
are packed with a segment tree over the remaining capacities, and each piece
then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationpulse.llm.storage import stored
from stationpulse.llm.words import slices

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text holding this is left to the slower tokenizer, which knows it as one token.
SPECIAL = "<|endoftext|>"
#: So is one with a longer run of white space, on which the fast one gives up.
LONGEST_SPACE = 100_000
_LONG_SPACE = re.compile(r"(?<!\s)\s{%d}" % LONGEST_SPACE)
END_ID = 0


@lru_cache(maxsize=1)
def _fast_tokenizer(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def full_tokenizer(folder: str) -> Tokenizer:
    """The slower tokenizer. It takes three times the memory of the fast one, in each
    Python worker, so only a text that needs it loads it."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, tokenizer_dir: str) -> array:
    """The ids of ``byte_bpe_50k.json`` for a text, without special tokens added."""
    if SPECIAL in text or len(text) >= LONGEST_SPACE and _LONG_SPACE.search(text):
        return array("I", full_tokenizer(tokenizer_dir).encode(text, add_special_tokens=False).ids)
    return array("I", _fast_tokenizer(tokenizer_dir).encode_ordinary(text))


def token_pieces(documents: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Tokenizes documents and cuts those that no sequence can hold.

    Reads ``doc_id`` and ``text``. A document's ids are those of its text (none
    if null or empty), then an end id. Only a document of more than ``length``
    ids is cut, into pieces of ``length``, of which the first may be shorter.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (unsigned little-endian 32-bit integers).
    Null and repeated ``doc_id`` are kept as they are, row by row.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _pieces(batches, tokenizer_dir, length),
                           "doc_id long, piece int, start long, length long, ids binary")


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_dir: str, length: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, limit=2 << 20)):
        out: tuple[list, ...] = ([], [], [], [], [])
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = token_ids(text or "", tokenizer_dir)
            ids.append(END_ID)
            data = np.frombuffer(ids, dtype=np.uint32).astype("<u4").tobytes()
            cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                for column, value in zip(out, (doc_id, piece, a, b - a, data[4 * a:4 * b])):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "piece", "start", "length", "ids"])


class OpenBins:
    """Groups of equally filled bins, found by remaining capacity.

    A segment tree over the capacities tells which have a group; the tightest
    that fits a piece is found in a number of steps logarithmic in the length
    of a sequence.
    """

    def __init__(self, length: int):
        self.width = 1 << length.bit_length()
        self.used = [0] * (2 * self.width)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def add(self, remaining: int, first: int, count: int) -> None:
        """Opens ``count`` bins from number ``first`` on with that much room."""
        if not count or not remaining:
            return
        self.groups.setdefault(remaining, []).append((first, count))
        self._tell(remaining)

    def take(self, size: int) -> tuple[int, int, int] | None:
        """Removes a group of the tightest bins with room for ``size``:
        remaining capacity, first bin and number of bins."""
        remaining = self._tightest(size)
        if remaining is None:
            return None
        group = self.groups[remaining].pop()
        self._tell(remaining)
        return remaining, *group

    def _tell(self, remaining: int) -> None:
        node = remaining + self.width
        self.used[node] = bool(self.groups[remaining])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def _tightest(self, size: int) -> int | None:
        node = size + self.width
        if self.used[node]:
            return size
        while node > 1 and (node % 2 or not self.used[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.width:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.width


def best_fit(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Packs ``counts[size]`` pieces of each size into bins of ``length``.

    Goes from the longest size down and puts each piece into the tightest open
    bin, all equal bins at a time. Returns runs of placements: ``(size, first
    rank, first bin, pieces per bin, offset in the bin)``; the pieces of that
    size from that rank on fill the bins from the first on.
    """
    bins, runs, opened = OpenBins(length), [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            remaining, first, count = bins.take(size) or (length, opened, -(-left // (length // size)))
            if first == opened:
                opened += count
            each = remaining // size
            full = min(count, left // each)
            runs.append((size, rank, first, each, length - remaining))
            bins.add(remaining - each * size, first, full)
            part = min(left - full * each, each) if full < count else 0
            if part:
                bins.add(remaining - part * size, first + full, 1)
            bins.add(remaining, first + full + bool(part), count - full - bool(part))
            rank, left = rank + full * each + part, left - full * each - part
    return runs


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Assigns pieces to as few sequences of at most ``length`` tokens as
    best-fit decreasing finds.

    ``pieces`` has a column ``length`` (1 to ``length``); all its columns are
    kept. Adds ``sequence_id`` and ``offset``, the piece's place in it; the
    pieces of a sequence follow each other from 0 without gaps.
    """
    kept = stored(pieces.select(F.struct("*").alias("piece"), "length", F.spark_partition_id().alias("rank_part")), "packing")
    key = ["length", "rank_part"]
    counts = kept.groupBy(*key).count()
    totals = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()
    place = _placement(best_fit({row["length"]: row["n"] for row in totals}, length))
    before = counts.select(*key, (F.sum("count").over(Window.partitionBy("length").orderBy("rank_part")) - F.col("count")).alias("rank_before"))
    ranked = (kept.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("rank_part")) - 1)
              .join(before, key))
    return (ranked.withColumn("placed", place("length", F.col("rank_before") + F.col("rank")))
            .select("piece.*", "placed.sequence_id", "placed.offset"))


def _placement(runs: list[tuple[int, int, int, int, int]]):
    """The place of a piece by its length and its rank among those of its length."""
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    sizes, first = np.unique(table[:, 0], return_index=True)
    last = np.append(first[1:], len(table))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(), rank.to_numpy()
        run = np.zeros(len(size), dtype=np.int64)
        for one in np.unique(size):
            k, own = np.searchsorted(sizes, one), size == one
            run[own] = first[k] + np.searchsorted(table[first[k]:last[k], 1], rank[own], "right") - 1
        _, begin, bin_id, each, offset = table[run].T
        nth = rank - begin
        return pd.DataFrame({"sequence_id": bin_id + nth // each, "offset": offset + nth % each * size})

    return place
