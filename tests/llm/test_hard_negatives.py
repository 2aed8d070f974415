import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationpulse.llm import hard_negatives as module
from stationpulse.llm.hard_negatives import Bucket, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected_negatives(rows, is_anchor, scale=256):
    """Compares every anchor with every row."""
    usable = [(i, label, [math.floor(scale * float(np.float32(x))) for x in vector]) for i, vector, label, _ in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for a, own, q in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, label) for i, label, v in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [(n, i) for n, i, label in scored if label != own and -50 * p <= -100 * n <= -95 * p]
            result += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:3], 1)]
    return sorted(result)


@pytest.mark.parametrize("spread", [0.2, 2.0])
def test_equals_comparing_all_pairs(spark, monkeypatch, spread):
    for name, value in (("BUCKET_VECTORS", 16), ("TASK_BUCKETS", 3), ("TASK_ANCHORS", 10)):
        monkeypatch.setattr(module, name, value)
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] * random.uniform(0.5, 2) + spread * random.normal(size=12)).tolist(), int(random.integers(0, 4)), "x") for i in range(300)]
    rows += [(i, rows[6][1], i % 3, "x") for i in range(300, 400)]  # one vector many times, with ties in every score
    rows += [(400, None, 1, "x"), (402, [1.0, None], 1, "x"), (404, [math.nan] * 12, 1, "x"), (406, [math.inf] * 12, 1, "x"), (408, [1.0] * 12, None, "x"),
             (None, [1.0] * 12, 1, "x"), (410, [0.0] * 12, 1, "x"), (412, [3.0, 1.0], 2, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 6 == 0)
    assert sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) \
        == expected_negatives(rows, lambda i: i % 6 == 0)


def test_few_vectors_are_scored_when_the_score_to_beat_is_high():
    random = np.random.default_rng(6)
    shares = random.normal(size=(2000, 16))
    shares[:20] = shares[7] + random.normal(size=(20, 16)) / 10
    vectors = (500 * shares / np.linalg.norm(shares, axis=1)[:, None]).astype(np.int32)
    ids = np.arange(2000)
    order = np.argsort(module._shares(vectors)[1], axis=0).T.astype(np.uint16)
    bucket = Bucket(*map(module.pack, (ids, ids, vectors, order)))
    lengths, shares = module._shares(vectors)
    scores = vectors.astype(np.int64) @ vectors[7]
    needed = int(0.9 * scores[7])
    chosen = set(bucket.candidates(shares[7], np.argsort(-np.abs(shares[7]))[:4], lengths[7], needed).tolist())
    reached = set(np.flatnonzero(scores >= needed))
    assert len(reached) >= 15 and reached <= chosen and len(chosen) < 500


def test_repeated_ids_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.75, 0.0], 2, "x"), (2, [0.5, 0.0], 3, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["positive_id"], r["negative_id"], r["negative_score"]) for r in found] == [(1, 2, 192 * 256)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
