import random

import pytest

from stationpulse.llm import near_duplicates as module
from stationpulse.llm.components import components
from stationpulse.llm.near_duplicates import near_duplicates


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()


def brute_force(texts, length, percent):
    """component_id by comparing all pairs; texts: id -> text."""
    sets = {i: shingles(t, length) for i, t in texts.items()}
    part = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i], part[i] == i) for i in texts}


def made_up_texts(seed, groups=12):
    """Invented texts: copies of a few base texts with more and more words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    texts, n = {0: None, 1: "", 2: " \n\t", 3: "One", 4: "one ", 5: "two words"}, 6
    for _ in range(groups):
        words = [word() for _ in range(rng.choice([7, 30, 80, 200]))]
        for _ in range(rng.randrange(1, 14)):
            texts[n] = rng.choice([" ", "\n"]).join(words)
            n += 1
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = word().upper()
    return texts


@pytest.mark.parametrize("task_shingles", [4_000_000, 1500])
def test_groups_equal_brute_force(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(module, "TASK_SHINGLES", task_shingles)
    texts = made_up_texts(5)
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, set_key string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, 3, 85).collect()}
    assert found == brute_force(texts, 3, 85)


def test_rows_without_id_and_repeated_rows(spark):
    same = "a text of six words here"
    rows = near_duplicates(spark.createDataFrame([(None, same), (4, same), (4, same), (2, same)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows) == [(-1, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(20)]
    star = [(100, 100 + i) for i in range(1, 30)]
    found = {r.node: r.component for r in components(spark.createDataFrame(path + star + [(7, 7)], "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
