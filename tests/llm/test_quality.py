import random
from collections import Counter

import numpy as np
import pytest

from stationpulse.llm.quality import SIGNS, judge, kneser_ney


def facts(text):
    text = text or ""
    lines, words = text.split("\n"), [w.decode() for w in text.encode().split()]
    with_words = [line for line in lines if line.encode().split()]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    n, again = len(words), len(inside)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(with_words) - len(set(with_words)), again,
            n < 10 or 100 * again > 20 * n)


def test_facts_and_bands(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["the", "an", "ré", "Or", "is"]) for _ in range(rng.randrange(1, 4)))
    texts = [None, "", " \n ", "a\nb\n a\na\nb", "# $x <|> é é", *(rng.choice([" ", "\n"]).join(word() for _ in range(rng.randrange(5, 120))) for _ in range(200))]
    texts += ["one two three four five six\n" * 4, " ".join(word() for _ in range(50)) + " a b c d e f a b c d e"]
    noise = ["".join(rng.choice("qxzjkvwpfg0123456789%^~") for _ in range(300)).replace("q", " ") for _ in range(5)]
    rows = [(i, t, rng.choice(["xx", None])) for i, t in enumerate(texts + noise)] + [(None, texts[20], "xx"), (6, texts[6], "xx")]
    found = judge(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            text = (texts + noise)[r.doc_id]
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == facts(text), text
            assert r.kept == (not r.base_failed and r.doc_id < len(texts)), (text, r.bits)


def test_copies_do_not_narrow_the_band(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        own = rng.sample(["the", "an", "ré", "or", "is", "mo", "tu", "gel", "bra", "ky"], 5)
        texts.append(" ".join("".join(rng.choice(own) for _ in range(rng.randrange(1, 7))) for _ in range(3000)))
    rows = list(enumerate(texts)) + [(100 + i, texts[0]) for i in range(300)]
    found = judge(spark.createDataFrame([(*row, "xx") for row in rows], "doc_id int, text string, lang string"))
    assert found.where("not kept").count() == 0


def test_chances_add_up_to_one():
    rng = np.random.default_rng(1)
    codes, counts = np.unique(rng.integers(0, 5, (400, 4)) @ SIGNS ** np.arange(4), return_counts=True)
    grams, own, left, shorter = kneser_ney(codes, counts)
    for context in (0, 1, 64 * 64 * 3 + 64 + 2, 99):
        chance = left[context] * shorter.reshape(-1, SIGNS)[context % SIGNS ** 2]
        chance[grams[grams // SIGNS == context] % SIGNS] += own[grams // SIGNS == context]
        assert chance.min() > 0 and chance.sum() == pytest.approx(1, abs=1e-4)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
