import random
import re
import time

from stationpulse.llm.licenses import NOTICES, PHRASES, find_licenses


def test_phrases_equal_word_by_word_search(spark):
    rng = random.Random(3)
    parts = ["MIT", "license", "License", "apache", "general", "public", "é", "x1", "licenses", "amit"]
    texts = [None, "", "MIT License", "mit-license\nMIT  license", "général public license", "mit license " * 2000,
             *("".join(rng.choice(parts) + rng.choice([" ", ", ", "-", "\n", "_"]) for _ in range(40)) for _ in range(150))]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        exact = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())
        assert found[i].n_words == len(words)
        assert sorted((m.first_word, m.label) for m in found[i].matches if m.phrase) == exact


def test_misspelt_notices_are_found_with_their_span(spark):
    """Notices with invented typing errors between invented words."""
    rng = random.Random(4)
    rows, labels = [], {}
    for i, (notice, label) in enumerate(list(NOTICES.items()) * 5):
        chars = list(notice)
        # A name of two letters must stand as it is, and its notice may have errors elsewhere.
        places = [k for k in range(1, len(chars) - 1) if " cc " not in notice[max(k - 3, 0):k + 4]]
        for _ in range(len(notice) // 10):
            chars[rng.choice(places)] = rng.choice(["", "q"])
        filler = [" ".join("".join(rng.choice("bdfgkmo") for _ in range(5)) for _ in range(30)) for _ in range(2)]
        rows.append((i, f"{filler[0]}. {''.join(chars).capitalize()}, {filler[1]}"))
        labels[i] = label
    rows += [(1000 + i, " ".join("".join(rng.choice("bdfgkmo") for _ in range(5)) for _ in range(200))) for i in range(20)]
    for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert (labels[r.doc_id] in {m.label for m in r.matches}) if r.doc_id < 1000 else not r.matches
        assert all(28 <= m.first_word <= 32 for m in r.matches if not m.phrase and m.label == labels[r.doc_id])


def test_notices_of_other_licenses_are_not_taken_for_a_known_one(spark):
    """Invented sentences around the names of licenses."""
    others = [f"This tool is released under the {name} license, see below." for name in ("GPL", "ISC", "new", "MPL", "zlib")]
    others += ["Licensed under acc by.", "Licensed under MC by law.", "It is subject to the terms of the Nokia Public License.", "Sold and licensed under us by the maker.", "Licensed under the Apple License"]
    known = ["This tool is released under the MIT license.", "This tool is relesed under the MTI license.", "Released undr the mt license",
             "It is subject to the terms of the Mozila Public License.", "This tool is released under the BSD license."]
    found = {r.doc_id: {m.label for m in r.matches} for r in
             find_licenses(spark.createDataFrame(list(enumerate(others + known)), "doc_id int, text string")).collect()}
    assert [found[i] for i in range(len(others))] == [set()] * len(others)
    assert [found[i + len(others)] for i in range(5)] == [{"mit"}, {"mit"}, {"mit"}, {"mpl"}, {"bsd"}]


def test_repeated_notices_take_time_in_proportion(spark):
    """A megabyte of notices that end in the middle of another license's."""
    text = "Licensed under CC BY and more. Relesed under the mti license. " * 16_000
    begin = time.monotonic()
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert time.monotonic() - begin < 30
    assert {label: sum(m.label == label for m in row.matches) for label in ("cc", "mit")} == {"cc": 16_000, "mit": 16_000}


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
