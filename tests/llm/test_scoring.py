import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationpulse.llm import scoring


@pytest.mark.parametrize("task_words, chunk_bytes, prior", [(8_000_000, 8 << 20, 1000), (300, 1000, 3)])
def test_scores_of_held_out_texts(spark, monkeypatch, task_words, chunk_bytes, prior):
    monkeypatch.setattr(scoring, "TASK_WORDS", task_words)
    monkeypatch.setattr(scoring, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "to", "ri", "É", "s"]) for _ in range(rng.randrange(1, 5)))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(1000, None), (1001, " \t"), (1002, "AN an\vTo \n"), (None, "an"), (7, "an ri"), (1003, "zzz " * 3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = scoring.score_texts(table, F.col("doc_id") % 3 != 0, prior).collect()
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    counts = Counter(t for i, ts in tokens if i is not None and i % 3 for t in ts)
    whole = sum(counts.values())
    exact = sorted((i or -1, len(ts), sum(t in counts for t in ts), sum(math.log10((counts[t] + 1) / (whole + len(counts) + 1)) for t in ts)) for i, ts in tokens)
    for r, e in zip(sorted(found, key=lambda r: (r.doc_id or -1, r.n_tokens, r.n_known, r.base_score)), exact, strict=True):
        assert (r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens) == (*e[:3], whole)
        assert r.base_score == pytest.approx(e[3]) and r.score < 0
    # The automaton, pair by pair.
    learnt = [ts for i, ts in tokens if i is not None and i % 3]
    pairs = Counter(p for ts in learnt for p in zip([None, *ts], ts))
    single = lambda t: (counts[t] + 1) / (whole + len(counts) + 1)
    chance = lambda v, w: (pairs[v, w] + prior * single(w)) / (counts[v] + prior)
    words = [*counts, "never learnt"]
    assert all(sum(chance(v, w) for w in words) == pytest.approx(1) for v in [None, *words[:20], words[-1]])
    expected = sorted(sum(math.log10(chance(*p)) for p in zip([None, *ts], ts)) for _, ts in tokens)
    assert sorted(r.score for r in found) == pytest.approx(expected)


def test_a_pair_learnt_once_counts_in_a_large_corpus(spark):
    table = spark.createDataFrame([(1, "a " * 1_200_000), (2, "b c"), (3, "c d"), (4, "b c"), (5, "b d")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in scoring.score_texts(table, F.col("doc_id") <= 3, prior_words=1).collect()}
    # Of three texts one begins with b; c follows b always, and ends one text of two.
    assert score[4] == pytest.approx(math.log10(1 / 4 * 1 / 2 * 1 / 3), abs=1e-4)
    assert score[5] < score[4] - 3


def test_empty_table(spark):
    assert scoring.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_learnt_pairs_help_on_held_out_texts(spark):
    rng = random.Random(2)
    after = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}  # an invented language in which two words can follow each
    rows = []
    for i in range(300):
        words = ["a"]
        while len(words) < 40:
            words.append(rng.choice(after[words[-1]]))
        rows.append((i, " ".join(words)))
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200, prior_words=10).where("doc_id >= 200")
    assert found.where("score < base_score / 2").count() == 0
