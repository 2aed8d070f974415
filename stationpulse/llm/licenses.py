"""License notices in documents, also when they are misspelt or cut.

Exact phrases are searched as they are. A short notice may hold a few errors:
cut into one more part than errors are allowed, at least one part must stand
there exactly (the pigeonhole principle). These parts are searched first, and
only around them a fuzzy expression verifies the whole notice. Notices of two
licenses may differ in a short name alone, so the name has a limit of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.words import slices

#: Phrases that name a license.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices, in lower case and without punctuation.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under a creative commons attribution": "cc",
    "licensed under cc by": "cc",
    "subject to the terms of the mozilla public license": "mpl",
    "released under the bsd license": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "made available under the terms of the eclipse public license": "epl",
    "distributed under the boost software license": "boost",
    "free and unencumbered software released into the public domain": "unlicense",
}
#: What names the license in a notice.
NAMES = ("mit", "apache", "general public", "creative commons", "cc", "mozilla", "bsd", "eclipse", "boost")
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 10

#: Lower-cases A-Z and blanks all ASCII characters but letters and digits.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
MATCHES = "array<struct<label: string, first_word: long, last_word: long, errors: int, phrase: boolean>>"


class Notice:
    """A notice with its parts and the expression that verifies it."""

    def __init__(self, text: str, label: str, names: Iterable[str] = NAMES):
        self.text, self.label = text.encode(), label
        self.errors = len(text) // CHARS_PER_ERROR
        cuts = [k * len(text) // (self.errors + 1) for k in range(self.errors + 2)]
        self.parts = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        expression, self.named = regex.escape(self.text), []
        for name in (name.encode() for name in names if f" {name} " in f" {text} "):
            # Most of a name of three letters or more must stand; one of two letters must be a word as it is.
            errors = min((len(name) - 1) // 2, self.errors) if len(name) > 2 else 0
            within = rb"(?:%s){e<=%d}" % (regex.escape(name), errors)
            expression = re.sub(rb"\b%s\b" % re.escape(regex.escape(name)), lambda _: within, expression)
            cuts = [k * len(name) // (errors + 1) for k in range(errors + 2)]
            self.named.append([name[a:b] for a, b in zip(cuts, cuts[1:])] if errors else [b" %s " % name])
        self.verify = regex.compile(rb"(?b)(?:%s){e<=%d}" % (expression, self.errors))

    def spans(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Where the notice stands in a text: start to end and errors."""
        found: dict[int, tuple[int, int]] = {}
        known: dict[bytes, tuple[int, int, int] | None] = {}
        covered = 0
        for at, offset in sorted((match.start(), offset) for offset, part in self.parts for match in re.finditer(re.escape(part), text)):
            if at < covered:
                continue
            begin = max(at - offset - self.errors, 0)
            around = text[begin:at - offset + len(self.text) + self.errors]
            if around not in known:
                known[around] = self._verified(around)
            if known[around]:
                start, end, errors = known[around]
                found[begin + start], covered = (begin + end, errors), begin + end
        return found

    def _verified(self, around: bytes) -> tuple[int, int, int] | None:
        """Start, end and errors of the notice in the text around a part of it."""
        at = around.find(self.text)
        if at >= 0:
            return at, at + len(self.text), 0
        # By the same principle a part of each name must stand exactly, too.
        if all(any(part in around for part in name) for name in self.named) and (match := self.verify.search(around)):
            return match.start(), match.end(), sum(match.fuzzy_counts)
        return None


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  names: Iterable[str] = NAMES) -> DataFrame:
    """Finds license phrases and notices in whole texts.

    Reads ``doc_id`` and ``text``. Words are runs of letters, digits and
    characters beyond ASCII, without case for A-Z. Returns for each row
    ``doc_id``, ``n_words`` and ``matches``: each with its ``label``, the first
    and last word it covers (from 0), its ``errors``, and whether it is a
    ``phrase``, whose words stand there exactly. Every place of a phrase is a
    match. A null text is empty. ``names`` are the words in notices that tell one
    license from another; few errors are allowed in them.
    """
    searched = [Notice(text, label, names) for text, label in notices.items()]
    exact = [(re.compile(rb"(?= %s )" % re.escape(phrase.encode())), len(phrase.split()), label) for phrase, label in phrases.items()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, matches = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().translate(_FOLD).split()
                sizes.append(len(words))
                matches.append(_matches(b" %s " % b" ".join(words), exact, searched))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(matches, _ARROW)],
                                             ["doc_id", "n_words", "matches"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id long, n_words long, matches {MATCHES}")


_ARROW = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                             ("errors", pa.int32()), ("phrase", pa.bool_())]))


def _matches(text: bytes, exact: list, notices: list[Notice]) -> list[dict]:
    """Matches in a text whose words stand between single spaces."""
    found = []
    for expression, length, label in exact:
        word, before = 0, 0
        for match in expression.finditer(text):
            word, before = word + text.count(b" ", before, match.start()), match.start()
            found.append({"label": label, "first_word": word, "last_word": word + length - 1, "errors": 0, "phrase": True})
    for notice in notices:
        for start, (end, errors) in sorted(notice.spans(text).items()):
            covered = text[start:end].strip()
            first = text.count(b" ", 0, text.index(covered, start)) - 1
            found.append({"label": notice.label, "first_word": first, "last_word": first + covered.count(b" "),
                          "errors": errors, "phrase": False})
    return found
