import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationpulse.llm.mixing import by_shard, mix, mixed_documents, shuffled, source_targets, taken_words


def fill(sizes, weights, repeats):
    """Targets by sharing round after round, in exact fractions of what is left."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > repeats * sizes[s]}
        for s in over or open_:
            target[s] = repeats * sizes[s] if over else weight[s] * level
            left -= target[s] if over else 0
        open_ = open_ - over if over else set()
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 1, 5, 100, 10_000]) for name in [None, "", "B", "a", "é", "zz", "10"][:rng.randrange(1, 8)]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [1, 2, 3]).collect()
    assert {r.source: r.target for r in found} == pytest.approx(fill(sizes, [1, 2, 3], 3))


def test_mix_takes_targets_and_repeats(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot"] * 6 + ["b", "c", None]), " ".join(["w"] * rng.choice([0, 1, 3, 40, 400])), "x") for i in range(600)]
    rows += [(None, "b", "no id", "x"), (3, "b", "same id", "x"), (3, "b", "same id", "x"), (601, "c", None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    found = taken_words(mix(documents, [1, 2, 3])).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    targets = fill(dict(sizes), [1, 2, 3], 3)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 64 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, taken_words(mix(documents.repartition(5), [1, 2, 3])).collect()))


@pytest.mark.parametrize("size", [1, 2, 7, 990, 1024])
def test_indexes_are_permuted_without_long_runs(spark, size):
    found = spark.range(size).select(*(shuffled(F.col("id"), F.lit(size), F.lit(key)).alias(f"k{key}") for key in range(3))).collect()
    orders = list(zip(*found))
    assert all(sorted(order) == list(range(size)) for order in orders)
    if size > 100:
        assert len(set(orders)) == 3
        assert all(sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 15 for order in orders)
        # The first half of the slots reads blocks from all over the source.
        assert all(abs(sum(i < size // 2 for i in order[:size // 2]) - size / 4) < size / 15 for order in orders)


def test_shards_together_hold_the_mix(spark):
    documents = spark.createDataFrame([(i, "ab"[i % 2], "w " * 64 * (1 + i % 3)) for i in range(600)], "doc_id long, source string, text string")
    mixed = mix(documents, [1, 2, 3], shards=8)
    shards = {r["shard"]: r["words"] for r in by_shard(mixed).groupBy("shard").agg(F.sum("piece_words").alias("words")).collect()}
    taken = taken_words(mixed).agg(F.sum("taken")).first()[0]
    assert sum(shards.values()) == taken and len(shards) == 8
    assert all(abs(words - taken / 8) < taken / 30 for words in shards.values())


def test_empty_table(spark):
    assert taken_words(mix(spark.createDataFrame([], "doc_id long, source string, text string"), [1])).count() == 0


def test_mixed_documents_hold_the_words_that_the_mix_reads(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 6 + ["b", None]), " ".join(f"w{k}" for k in range(rng.choice([0, 1, 3, 40, 900]))), i) for i in range(300)]
    documents = spark.createDataFrame([*rows, (None, "b", None, 0)], "doc_id long, source string, text string, times int")
    found = mixed_documents(documents, [1, 2, 3]).collect()
    taken, sizes, texts = Counter(), Counter(), {r[0]: r[2] for r in rows}
    for i, source, text, _ in rows:
        sizes[source] += len(text.split())
    for r in found:
        taken[r.source] += len(r.text.split())
        assert r.times == r.doc_id and (r.text == texts[r.doc_id] or set(r.text.split()) < set(texts[r.doc_id].split()))
    targets = fill(dict(sizes), [1, 2, 3], 3)
    assert all(abs(taken[s] - targets[s]) <= 256 for s in sizes)
    assert max(Counter(r.doc_id for r in found).values()) <= 3
