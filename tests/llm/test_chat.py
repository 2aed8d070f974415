import random

from pyspark.sql import functions as F

from stationpulse.llm.chat import format_chats, learned_text, parse_chat


def test_conversations_come_back(spark):
    """Made-up turns full of the template's own control strings."""
    rng = random.Random(6)
    parts = ["### ", ": ", "</turn>", "</turn>\n", "\\", "<", "/turn>", "\n", "user", "é𝄞", " ", "$0", "</turn", ":"]
    rows = [(c if c else None, t, rng.choice(["user", "assistant", "a: b", "x</turn>\n", None]),
             None if rng.random() < 0.1 else "".join(rng.choice(parts) for _ in range(rng.randrange(7))))
            for c in range(150) for t in range(rng.randrange(1, 6))]
    rows += [(3, 0, "user", "tie"), (3, 0, "user", "tie"), (4, None, "assistant", "no turn")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    found = format_chats(table).select("conv_id", parse_chat(F.col("formatted")).alias("turns"),
                                       learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()
    assert len(found) == len({r[0] for r in rows})
    for r in found:
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert sorted(map(tuple, r.turns)) == sorted(x[1:] for x in own)
        order = [t for t, *_ in own]
        if len(set(order)) == len(order):
            assert [tuple(t) for t in r.turns] == [x[1:] for x in own]
            assert r.learned == "".join(text for _, role, text in own if role == "assistant")


def test_plain_text_is_not_escaped(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi: there"), (1, 1, "assistant", "</b> ok")], "conv_id int, turn int, role string, text string")
    assert format_chats(table).first().formatted == "### user: Hi: there</turn>\n### assistant: </b> ok</turn>\n"


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
