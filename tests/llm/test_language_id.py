import random

from pyspark.sql import functions as F

from stationpulse.llm.language_id import identify, learn_languages

#: Invented vocabularies of two languages.
WORDS = {"aa": ["vel", "aro", "minta", "ço", "ilu"], "bb": ["krsht", "zrub", "vlk", "aro", "ßt"]}


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(3, 60))), lang) for i in range(400) for lang in [rng.choice(["aa", "aa", "bb"])]]
    table = spark.createDataFrame(rows + [(-1, None, "aa"), (-2, "vel", None)], "i int, text string, lang string")
    model = learn_languages(table.where("i % 2 = 0"), sample_documents=60)
    found = table.where("i % 2 = 1").withColumn("found", identify(F.col("text"), model, spark)).select("i", "lang", "found.*").toDF("i", "lang", "pred", "score", "bits").collect()
    assert sum(r.lang == r.pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_a_language_of_few_texts_with_many_copies_is_learnt(spark):
    rows = [(" ".join(WORDS["aa"][(i + k * k) % 5] for k in range(i % 40 + 5)), "aa") for i in range(200)]
    rows += [(text, "bb") for text in ("krsht zrub vlk", "zrub ßt krsht", "vlk ßt zrub") for _ in range(500)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample_documents=10)
    assert spark.createDataFrame([("zrub vlk krsht",)], "text string").select(identify(F.col("text"), model, spark).lang).first()[0] == "bb"


def test_texts_without_letters(spark):
    model = learn_languages(spark.createDataFrame([("vel aro", "aa"), ("vlk", "bb")], "text string, lang string"))
    texts = spark.createDataFrame([(None,), ("",), ("12 - 3!",), ("a" * 100_000,), ("中",)], "text string")
    found = [r.f.lang for r in texts.select(identify(F.col("text"), model, spark).alias("f")).collect()]
    assert found[:3] == ["und"] * 3 and set(found[3:]) <= {"aa", "bb"}


def test_nothing_to_learn_from(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert spark.createDataFrame([("text",)], "text string").select(identify(F.col("text"), model, spark).lang).first()[0] == "und"
