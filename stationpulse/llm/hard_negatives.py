"""Hard negatives: for an anchor and a vector of its label, the best-scored
vectors of other labels that still score clearly below it.

Vectors are searched exactly, by their inner product, in buckets of similar
length. A bucket holds, for each coordinate, its vectors sorted by their share
of that coordinate. The score to beat tells which shares a vector can have in
the coordinates where the anchor is largest; only vectors within all of these
ranges are scored. (Teflioudi, Gemulla and Mykytiuk: LEMP, 2015.)

Each group of buckets meets each block of anchors in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.llm.arrays import pack, unpack
from stationpulse.llm.storage import stored

#: Vectors of a bucket; buckets and anchors that meet in one task.
BUCKET_VECTORS = 2048
TASK_BUCKETS = 8
TASK_ANCHORS = 4096
#: Coordinates whose ranges are intersected.
FOCUS = 4
#: Larger components, as whole numbers, could overflow a score.
LARGEST = float(1 << 26)

_BUCKET = "vec_ids binary, labels binary, vectors binary, sorted binary"


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Mines negatives for every anchor and each of its positives.

    Reads ``vec_id``, ``label`` (a whole number) and ``embedding``. A component x
    counts as ``floor(scale * x)``, so scores are whole numbers. Higher scores
    come first, and smaller ids among equal ones. An anchor (a row where
    ``anchors`` holds) has as positives the first ``positives`` others of its
    label. For each, the first ``negatives`` of other labels are returned that
    score from ``least_percent`` to ``most_percent`` of it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id or label, a null vector, or a component that is null, not
    finite or beyond 2^26 after scaling take no part. Of rows that repeat an id,
    the one with the smallest label and vector counts. Missing components of
    shorter vectors are 0.
    """
    whole = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           whole.alias("scaled"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .groupBy("vec_id").agg(F.min(F.struct("label", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"), "anchor")).alias("row"))
            .select("vec_id", "row.*"))
    rows = stored(rows, "hard_negatives")
    buckets = stored(rows.select("vec_id", "label", "vector").mapInArrow(_buckets, _BUCKET), "hard_negatives")
    asking = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    everything = F.struct(F.lit(0).cast("long").alias("key"), F.lit(-1 << 62).alias("least"), F.lit(1 << 62).alias("most"))
    found = stored(_search(buckets, asking.withColumn("ranges", F.array(everything)), positives, same_label=True)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")

    score = F.col("positive_score")
    least, most = F.ceil(score * least_percent / F.lit(100)), F.floor(score * most_percent / F.lit(100))
    ranges = (found.select("anchor_id", F.struct(F.col("positive_id").alias("key"), least.alias("least"), most.alias("most")).alias("range"))
              .where("range.least <= range.most").groupBy("anchor_id").agg(F.collect_list("range").alias("ranges")))
    below = _search(buckets, asking.join(ranges, "anchor_id"), negatives, same_label=False)
    return (below.withColumnRenamed("key", "positive_id").join(found, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def _search(buckets: DataFrame, anchors: DataFrame, best: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its ``ranges`` of scores the ``best`` vectors
    within it: ``anchor_id``, ``key`` of the range, ``rank``, ``vec_id``, ``score``."""
    parts, blocks = buckets.count() // TASK_BUCKETS + 1, anchors.count() // TASK_ANCHORS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Every group of buckets meets every block of anchors once.
    left = buckets.withColumn("part", F.pmod(F.xxhash64("vec_ids"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
    right = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(
        lambda own, asking: _best_in(own, asking, best, same_label), "anchor_id long, key long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    sizes = np.array([len(v) for v in vectors], dtype=np.int64)
    matrix = np.zeros((len(vectors), sizes.max(initial=0)), dtype=np.int32)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.concatenate(vectors) if len(vectors) else 0
    return matrix


def _shares(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each vector, and its coordinates at length 1."""
    lengths = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))
    return lengths, vectors / np.maximum(lengths, 1)[:, None]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the vectors of each batch into buckets, the longest first."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix([np.asarray(v, dtype=np.int32) for v in batch.column("vector").to_pylist()])
        ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
        lengths, shares = _shares(vectors)
        longest = np.argsort(-lengths, kind="stable")
        own = [longest[a:a + BUCKET_VECTORS] for a in range(0, len(longest), BUCKET_VECTORS)]
        columns = ([pack(ids[k]) for k in own], [pack(labels[k]) for k in own], [pack(vectors[k]) for k in own],
                   [pack(np.argsort(shares[k], axis=0).T.astype(np.uint16)) for k in own])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["vec_ids", "labels", "vectors", "sorted"])


class Bucket:
    """Vectors of similar length with their sorted coordinate lists."""

    def __init__(self, vec_ids: bytes, labels: bytes, vectors: bytes, sorted: bytes):
        self.ids, self.labels = unpack([vec_ids], np.int64), unpack([labels], np.int64)
        whole = unpack([vectors], np.int32).reshape(len(self.ids), -1)
        lengths, shares = _shares(whole)
        self.longest, self.coordinates = lengths.max(), np.ascontiguousarray(shares.T)
        self.order = unpack([sorted], np.uint16).reshape(-1, len(self.ids)).astype(np.int64)
        self.lists = np.take_along_axis(self.coordinates, self.order, axis=1)
        self.largest = int(np.abs(whole).max(initial=1)) * max(whole.shape[1], 1)
        self.vectors = {kind: whole.astype(kind) for kind in (np.float32, np.int64)}

    def candidates(self, share: np.ndarray, focus: np.ndarray, length: float, score: int) -> np.ndarray | slice:
        """The vectors that may reach a score with an anchor of that length and
        those coordinates at length 1, by the ranges of its ``focus`` coordinates."""
        if score <= 0:
            return slice(None)
        cosine = score / max(length * self.longest, 1e-9)
        if cosine > 1 + 1e-9:
            return slice(0)
        cosine, own = min(cosine, 1.0), share[focus]
        spread = np.sqrt(np.maximum(1 - own ** 2, 0) * (1 - cosine ** 2))
        low = np.where(own < -cosine, -1.0, own * cosine - spread) - 1e-9
        high = np.where(own > cosine, 1.0, own * cosine + spread) + 1e-9
        ranges = sorted((np.searchsorted(self.lists[f], b, "right") - (begin := np.searchsorted(self.lists[f], a, "left")), begin, f, a, b)
                        for f, a, b in zip(focus, low, high))
        size, begin, first, *_ = ranges[0]
        found = self.order[first, begin:begin + size]
        for _, _, f, a, b in ranges[1:]:
            values = self.coordinates[f, found]
            found = found[(values >= a) & (values <= b)]
        # Most of a bucket is scored faster in one piece.
        return found if 4 * len(found) < len(self.ids) else slice(None)

    def scores(self, vector: np.ndarray, chosen: np.ndarray | slice) -> np.ndarray:
        # Sums of whole numbers below 2^24 are exact as 32-bit floating-point numbers.
        kind = np.float32 if int(np.abs(vector).max(initial=0)) * self.largest < 1 << 24 else np.int64
        width = min(len(vector), len(self.coordinates))
        return (self.vectors[kind][chosen, :width] @ vector[:width].astype(kind)).astype(np.int64)


def _best_in(own: pd.DataFrame, anchors: pd.DataFrame, best: int, same_label: bool) -> pd.DataFrame:
    """The best vectors of some buckets for each anchor and range of scores."""
    found = []
    if len(own) and len(anchors):
        buckets = sorted((Bucket(*row) for row in own[["vec_ids", "labels", "vectors", "sorted"]].itertuples(index=False)), key=lambda b: -b.longest)
        vectors = _matrix(list(anchors["vector"]))
        lengths, shares = _shares(vectors)
        focus = np.argsort(-np.abs(shares[:, :min(len(b.lists) for b in buckets)]), axis=1)[:, :FOCUS]
        for anchor_id, label, ranges, *anchor in zip(anchors["anchor_id"], anchors["label"], anchors["ranges"], vectors, shares, focus, lengths):
            kept = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(ranges)
            needed = [r["least"] for r in ranges]
            for bucket in buckets:
                chosen = bucket.candidates(*anchor[1:], min(needed))
                scores = bucket.scores(anchor[0], chosen)
                high = np.flatnonzero(scores >= min(needed))
                ids = bucket.ids[chosen][high]
                wanted = ((bucket.labels[chosen][high] == label) == same_label) & (ids != anchor_id)
                scores, ids = scores[high][wanted], ids[wanted]
                if not len(ids):
                    continue
                for k, one in enumerate(ranges):
                    within = (scores >= needed[k]) & (scores <= one["most"])
                    if within.any():
                        ours, theirs = np.append(kept[k][0], scores[within]), np.append(kept[k][1], ids[within])
                        first = np.lexsort((theirs, -ours))[:best]
                        kept[k] = ours[first], theirs[first]
                        if len(first) == best:
                            needed[k] = max(needed[k], ours[first[-1]])
            for one, (scores, ids) in zip(ranges, kept):
                found += [(anchor_id, one["key"], *pair) for pair in zip(ids, scores)]
    return pd.DataFrame(found, columns=["anchor_id", "key", "vec_id", "score"], dtype="int64")
