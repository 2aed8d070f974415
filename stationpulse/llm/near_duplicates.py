"""Near-duplicate groups of documents by min-max hashing.

Texts are compared by their sets of word shingles. A signature keeps the
smallest and the largest value of the set under each of a number of hash
functions, so one evaluation gives two values. Bands of these values bring
documents together that may be alike; the links are then confirmed on the full
sets, so no false link remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.components import components
from stationpulse.llm.storage import stored
from stationpulse.llm.words import distinct, runs, slices, text_bytes, word_hashes

BANDS = 36
BAND_VALUES = 8
#: Shingles that one comparison task may hold; larger groups are compared in blocks.
TASK_SHINGLES = 4_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 31, BANDS * BAND_VALUES // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_VALUES // 2, dtype=np.uint32)
_DEAL = _RANDOM.permutation(BANDS * BAND_VALUES)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets are alike, directly or over others.

    A document's set holds its distinct runs of ``shingle_words`` words (white
    space separates words, A-Z counts as a-z); a shorter text is one run. Two
    documents are linked when their sets share at least ``similarity_percent``
    percent of their union.

    Reads the columns ``doc_id`` and ``text`` and returns one row for each row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links lead to, itself included) and ``kept`` (whether that is its own).
    Null, empty and white-space texts have no shingles and no links. Rows that
    repeat a ``doc_id`` are one document with several texts. A row without
    ``doc_id`` is linked with nothing, has no ``component_id`` and is kept.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(rows.mapInArrow(
        lambda batches: _sign(batches, shingle_words),
        "doc_id long, n_shingles long, set_key binary, bands array<long>"), "near_duplicates")
    usable = signed.where("doc_id is not null and n_shingles > 0")

    # One document stands for all with the same set.
    classes = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "near_duplicates")
    banded = (usable.join(classes, ["set_key", "doc_id"])
              .select(F.xxhash64("set_key").alias("node"), "doc_id", "n_shingles", F.explode("bands").alias("band")))
    centres = stored(banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("other"))
                     .where("centre != other"), "near_duplicates")
    candidates = components(banded.join(centres, "band")
                            .select(F.col("node").alias("a"), F.col("centre").alias("b")))

    links = _confirmed(rows, signed, classes, candidates, shingle_words, similarity_percent)
    same_text = usable.join(classes.withColumnRenamed("doc_id", "first"), "set_key").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    reached = components(links.unionByName(same_text))
    return (signed.join(reached, signed["doc_id"] == reached["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    data, bounds = text_bytes(batch.column("text"))
    hashes, first = word_hashes(data, bounds)
    for a, b in zip(first[:-1], first[1:]):
        yield distinct(runs(hashes[a:b], min(shingle_words, b - a))) if b > a else hashes[:0]


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sizes, keys, bands = [], [], []
        for shingles in _sets(batch, shingle_words):
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(_bands(shingles) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature's smallest and largest values."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    high = np.zeros(len(_FACTORS), dtype=np.uint32)
    for a in range(0, len(values), 2048):
        hashed = _FACTORS[:, None] * values[None, a:a + 2048] + _SHIFTS[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    dealt = np.concatenate((low, high))[_DEAL].astype(np.uint64).reshape(BANDS, BAND_VALUES)
    return runs(np.column_stack((np.arange(BANDS, dtype=np.uint64), dealt)).ravel(), BAND_VALUES + 1)[::BAND_VALUES + 1].view(np.int64)


def _confirmed(rows: DataFrame, signed: DataFrame, classes: DataFrame, candidates: DataFrame,
               shingle_words: int, similarity_percent: int) -> DataFrame:
    """Links between documents with different sets, from comparing the full
    sets within each group of candidates."""
    chosen = (signed.join(classes, ["set_key", "doc_id"]).withColumn("node", F.xxhash64("set_key"))
              .join(candidates, "node").select("doc_id", "set_key", "n_shingles", "component"))
    blocks = chosen.groupBy("component").agg(
        F.ceil(2 * F.sum("n_shingles") / TASK_SHINGLES).alias("blocks"))
    # A group beyond one task's size is dealt into blocks, and each pair of blocks is compared.
    tasks = (chosen.join(blocks, "component")
             .withColumn("own", F.when(F.col("blocks") > 2, F.pmod(F.xxhash64("doc_id"), "blocks")).otherwise(0))
             .withColumn("other", F.explode(F.when(F.col("blocks") > 2, F.sequence(F.lit(0), F.col("blocks") - 1))
                                            .otherwise(F.array(F.lit(0).cast("long")))))
             .select("doc_id", "set_key", F.struct("component", F.least("own", "other").alias("i"),
                                                   F.greatest("own", "other").alias("j")).alias("task")))
    tasks = tasks.groupBy("doc_id", "set_key").agg(F.collect_set("task").alias("tasks"))
    sets = (rows.join(tasks, "doc_id")
            .mapInArrow(lambda batches: _expand(batches, shingle_words),
                        "doc_id long, component long, i long, j long, shingles binary"))
    return sets.groupBy("component", "i", "j").applyInPandas(
        lambda group: _compare(group, similarity_percent), "a long, b long")


def _expand(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """The packed shingle set of each candidate, once for each of its tasks."""
    for batch in (part for whole in batches for part in slices(whole, limit=1 << 20)):
        ids, tasks, sets = [], [], []
        for doc_id, key, own, shingles in zip(batch.column("doc_id").to_pylist(), batch.column("set_key").to_pylist(),
                                              batch.column("tasks").to_pylist(), _sets(batch, shingle_words)):
            packed = shingles.tobytes()
            if xxhash.xxh3_128_digest(packed) == key:  # else another text under the same id
                ids += [doc_id] * len(own)
                tasks += own
                sets += [packed] * len(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *(pa.array([t[k] for t in tasks], pa.int64()) for k in ("component", "i", "j")),
             pa.array(sets, pa.binary())], ["doc_id", "component", "i", "j", "shingles"])


def _compare(group: pd.DataFrame, similarity_percent: int) -> pd.DataFrame:
    """Links that join the same documents as all pairs above the similarity.

    One document at a time is compared with all others, and those above join
    its part. Once every document still to be compared lies in one part, no
    link between two parts can be left.
    """
    ids = group["doc_id"].to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets])
    count = len(ids)
    owner = np.repeat(np.arange(count, dtype=np.int32), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    part, waiting = np.arange(count), np.ones(count, dtype=bool)
    links: list[tuple[int, int]] = []
    while waiting.any():
        left = np.bincount(part[waiting], minlength=count)
        main = left.argmax()
        outside = waiting & (part != main)
        if not outside.any():
            break
        x = outside.argmax()
        waiting[x] = False
        begin, end = np.searchsorted(values, sets[x], "left"), np.searchsorted(values, sets[x], "right")
        length = end - begin
        hits = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(owner[hits], minlength=count)
        near = np.flatnonzero(100 * shared >= similarity_percent * (sizes + sizes[x] - shared))
        for other in np.unique(part[near]):
            if other != part[x]:
                links.append((ids[x], ids[near[part[near] == other][0]]))
                part[part == other] = part[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
