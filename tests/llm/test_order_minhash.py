import random

from pyspark.sql import functions as F

from stationpulse.llm.order_minhash import HEX_DIGITS, VALUES, fingerprint, likeness


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprint(F.col("text")).alias("f"))
    return [r.f for r in rows.orderBy("i").collect()]


def like(spark, a, b):
    return spark.createDataFrame([(a, b)], "a string, b string").select(likeness(F.col("a"), F.col("b"))).first()[0]


def test_odd_texts_have_fingerprints(spark):
    found = prints(spark, [None, "", " \n", "one", "one", "one two", "x" * 3000, "漢字仮名交じり文", "a b c " * 2000])
    assert all(len(f) == VALUES * HEX_DIGITS and int(f, 16) >= 0 for f in found)
    assert found[0] == found[1] == found[2] and found[3] == found[4]
    assert len(set(found)) == 6


def test_likeness_falls_with_edits_and_order(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdef") for _ in range(4)) for _ in range(400)]
    few, many = list(words), list(words)
    for _ in range(4):
        few[rng.randrange(400)] = "edit"
    for _ in range(80):
        many[rng.randrange(400)] = "edit"
    moved = [w for k in rng.sample(range(40), 40) for w in words[10 * k:10 * k + 10]]
    other = ["".join(rng.choice("uvwxyz") for _ in range(4)) for _ in range(400)]
    base, *rest = prints(spark, [" ".join(x) for x in (words, few, many, moved, other)])
    few, many, moved, other = (like(spark, base, f) for f in rest)
    assert 1 > few > 0.8 > many > other == 0
    assert moved < 0.7, "the same k-mers in another order are less alike"


def test_repeated_kmers_are_numbered(spark):
    once, often = prints(spark, ["la di da " * 3, "la di da " * 300])
    assert like(spark, once, often) < 0.2
