import random

from stationpulse.llm.line_dedup import remove_repeated_passages


def made_up_lines(rng, n, words=(1, 9)):
    return [" ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(rng.randrange(*words))) for _ in range(n)]


def test_only_repeats_go_and_first_occurrence_stays(spark):
    rng = random.Random(4)
    passage = made_up_lines(rng, 30, (4, 12))
    long_line = " ".join(made_up_lines(rng, 20, (4, 9)))
    texts = {i: made_up_lines(rng, rng.randrange(1, 20)) for i in range(40)}
    for i in range(10, 40, 2):
        at = rng.randrange(len(texts[i]) + 1)
        texts[i][at:at] = passage if i % 4 else [long_line]
    rows = [(i, "\n".join(lines), "x") for i, lines in texts.items()]
    found = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id int, text string, spans string")).collect()}
    assert len(found) == 40 and found[0].spans == "x"
    for i, lines in texts.items():
        left = found[i].text.split("\n") if found[i].text else []
        rest = iter(lines)
        assert all(line in rest for line in left), "lines stay in order"
        assert found[i].removed_lines == len(lines) - len(left)
        inserted = set(passage) | {long_line}
        assert set(lines) - inserted <= set(left), "lines of its own stay"
        if i in (10, 12) or i < 10 or i % 2:
            assert left == lines
        elif i % 4:
            assert len(set(left) & set(passage)) < 12
        else:
            assert long_line not in left


def test_odd_rows(spark):
    passage = "\n".join(["one two three four five six"] * 8)
    rows = [(None, passage), (None, None), (5, ""), (6, passage), (6, passage), (7, "\n\n\n"), (8, passage + "\r\nend")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    texts = [r.text for r in found if r.doc_id == 6]
    assert texts[0] == texts[1]
    assert {r.text for r in found if r.doc_id in (5, 7)} == {"", "\n\n\n"}
    assert None in [r.text for r in found if r.doc_id is None]


def test_exact_copies_leave_one(spark):
    text = "\n".join(made_up_lines(random.Random(1), 12, (11, 20)))
    found = remove_repeated_passages(spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text == text for r in found} == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
