"""The stages of the corpus pipeline on made-up documents, and the whole of it."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, times int, rank int, row string"
WORDS = "the house old river of light and a green stone while it rains under long bridges she walks home with bread for all her friends".split()


def documents(spark, texts, source="web"):
    return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text), "x", 1, 2, "y") for i, text in enumerate(texts)], SCHEMA)


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(words))


def test_noise_goes_and_prose_stays(spark):
    rng = random.Random(1)
    noise = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(400))
    docs = documents(spark, [*(prose(rng, 80) for _ in range(40)), None, "", "12 34 --", noise])
    kept = pipeline.keep_languages(spark, docs.where("doc_id < 43").unionByName(docs.where("doc_id = 43").withColumn("lang", F.lit(None))), "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_passages_go_from_later_documents(spark):
    rng = random.Random(2)
    passage = "\n".join(prose(rng, 20) for _ in range(6))
    own = ["\n".join(prose(rng, 15) for _ in range(8)) for _ in range(3)]
    docs = documents(spark, [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", own[2], passage, None])
    left = {r.doc_id: r for r in pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left[0].text == f"{own[0]}\n{passage}" and left[2].text == own[2]
    assert own[1].split("\n", 1)[1] in left[1].text and len(left[1].text) < len(own[1]) + len(passage) / 2
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.row == "y" for r in left.values())


def test_one_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        words = [f"{rng.choice(WORDS)}{rng.randrange(1000)}" for _ in range(200)]
        texts.append(" ".join(words))
        for place in rng.sample(range(200), 3):  # three words of 200 leave over 85 % of the shingles alike
            words[place] = "changed"
        texts.append(" ".join(words))
    kept = pipeline.drop_near_duplicates(spark, documents(spark, [*texts, texts[0], None, ""]), "").collect()
    assert {r.doc_id for r in kept} == {*range(0, 300, 2), 301, 302}


def test_sources_are_mixed(spark):
    rng = random.Random(4)
    docs = documents(spark, [prose(rng, 300) for _ in range(60)], "a").unionByName(
        documents(spark, [prose(rng, 300) for _ in range(60)], "b").withColumn("doc_id", F.col("doc_id") + 100))
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words["a"] == pytest.approx(12_000, abs=256) and words["b"] == pytest.approx(24_000, abs=256)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_whole_pipeline(spark, data_root, scratch, rows):
    folder = os.path.join(data_root, "odd")
    if rows == "none":
        spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
        folder = scratch
    packed = pipeline.run(spark, folder).collect()
    assert (len(packed) > 0) == (rows == "odd")
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert all(n <= 2048 for n in filled.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(max(memoryview(bytes(r.ids)).cast("I")) < tokenizer.get_vocab_size() for r in packed)
