import math
import random

import numpy as np

from stationpulse.llm import byte_model
from stationpulse.llm.byte_model import START, ByteModel, count_grams


def grams_of(texts_by_label):
    """Counts of all n-gram lengths, one position at a time."""
    counts = {}
    for label, texts in enumerate(texts_by_label):
        for text in texts:
            padded = START + text
            for i in range(3, len(padded)):
                for n in range(1, 5):
                    key = label, n, int.from_bytes(padded[i - n + 1:i + 1], "big")
                    counts[key] = counts.get(key, 0) + 1
    return counts


def chance(counts, label, context, byte, known={}):
    """The chance of a byte by following the escapes down to no context."""
    if context is None:
        return 1 / 256
    key = id(counts), label, context, byte
    if key not in known:
        known[key] = worked_out(counts, label, context, byte)
    return known[key]


def worked_out(counts, label, context, byte):
    shorter = context[1:] if context else None
    own = {b: counts.get((label, len(context) + 1, int.from_bytes(context + bytes([b]), "big")), 0) for b in range(256)}
    total, seen = sum(own.values()), [b for b in own if own[b]]
    if not total:
        return chance(counts, label, shorter, byte)
    if own[byte]:
        return (own[byte] - 0.5) / total
    others = sum(chance(counts, label, shorter, b) for b in range(256) if not own[b])
    return 0.5 * len(seen) / total * chance(counts, label, shorter, byte) / others


def test_bits_equal_chances_worked_out_one_by_one(monkeypatch):
    monkeypatch.setattr(byte_model, "LANE_BYTES", 5)
    rng = random.Random(2)
    made_up = lambda letters, n: bytes(rng.choice(letters) for _ in range(n))
    learnt = [[made_up(b"ab ", 30), made_up(b"abc", 9)], [made_up(b"bcd\xff", 40)]]
    counts = grams_of(learnt)
    after = lambda label, n, code: sum(m for (k, size, c), m in counts.items() if (k, size, c >> 8) == (label, n, code >> 8))
    model = ByteModel([(*key, n, after(*key)) for key, n in counts.items()], 2)
    texts = [b"", b"a", made_up(b"abcd z", 14), made_up(b"abcd z", 5)]
    found = model.bits(texts)
    for text, row in zip(texts, found):
        padded = START + text
        for label in range(2):
            exact = -sum(math.log2(chance(counts, label, padded[i - 3:i], padded[i])) for i in range(3, len(padded)))
            assert abs(row[label] - exact) < 1e-4 * max(1, exact)


def test_counted_grams():
    codes, counts = count_grams([b"aab", b"", b"b"])
    found = {int(c).to_bytes(4, "big"): n for c, n in zip(codes, counts)}
    assert found == {b"\n\n\na": 1, b"\n\naa": 1, b"\naab": 1, b"\n\n\nb": 1}
    assert np.array_equal(ByteModel([], 1).bits([b"xy"]), [[16.0]])
