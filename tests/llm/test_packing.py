import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stationpulse.llm.packing import best_fit, full_tokenizer, pack, token_ids, token_pieces

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")


def naive_best_fit(sizes, length):
    """Remaining capacities after putting each size, longest first, into the tightest bin."""
    bins = []
    for size in sorted(sizes, reverse=True):
        fitting = [k for k, room in enumerate(bins) if room >= size]
        if fitting:
            bins[min(fitting, key=lambda k: bins[k])] -= size
        else:
            bins.append(length - size)
    return sorted(bins)


def test_counts_pack_like_single_pieces():
    rng = random.Random(1)
    for length in (1, 7, 16, 100):
        for _ in range(40):
            sizes = [rng.randrange(1, length + 1) for _ in range(rng.randrange(60))]
            counts = {s: sizes.count(s) for s in set(sizes)}
            runs = best_fit(counts, length)
            used, placed = defaultdict(list), 0
            for size in counts:
                own = [r for r in runs if r[0] == size] + [(size, counts[size])]
                for (_, rank, first, each, offset), after in zip(own, own[1:]):
                    for k in range(after[1] - rank):
                        used[first + k // each].append((offset + k % each * size, size))
                        placed += 1
            assert placed == len(sizes)
            for pieces in used.values():
                pieces.sort()
                assert [a for a, _ in pieces] == [sum(s for _, s in pieces[:k]) for k in range(len(pieces))]
            assert sorted(length - sum(s for _, s in p) for p in used.values()) == naive_best_fit(sizes, length)


def test_packed_documents_hold_all_tokens(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "It's 12 o'clock,  élan \n\n", "x" * 5000, "an <|endoftext|> mark",
             *[" ".join(rng.choice(["the", "Übung", "42", "run-on"]) for _ in range(rng.randrange(900))) for _ in range(60)]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (7, texts[7], 1)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, length int").repartition(3)
    packed = pack(token_pieces(documents, TOKENIZER_DIR, 128), 128).collect()
    reference = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length <= 128
        pieces[r.doc_id].add((r.piece, r.start, tuple(ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        found = sorted(pieces[i])
        whole = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for p in found for x in p[2]] == whole
        assert [p[0] for p in found] == list(range(-(-len(whole) // 128)))
        assert all(p[1] == sum(len(q[2]) for q in found[:k]) and (k == 0 or len(p[2]) == 128) for k, p in enumerate(found))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
    assert len(sequences) == len(naive_best_fit([r.length for r in packed], 128))


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER_DIR)).count() == 0


def test_long_runs_of_white_space_have_the_ids_of_the_full_tokenizer():
    full = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    for text in ("a" + " " * 3_000_000 + "b", "\n" * 3_000_000, "a \t\n" + " \n" * 60_000 + " b", " " * 99_999 + "b"):
        assert token_ids(text, TOKENIZER_DIR).tolist() == full.encode(text, add_special_tokens=False).ids


def test_all_columns_of_pieces_are_kept(spark):
    pieces = spark.createDataFrame([(5, "a", "b", "c"), (3, "d", "e", "f")], "length long, rank string, rank_part string, placed string")
    packed = pack(pieces, length=8).collect()
    assert sorted(r[:4] for r in packed) == [(3, "d", "e", "f"), (5, "a", "b", "c")]
    assert sorted((r.sequence_id, r.offset) for r in packed) == [(0, 0), (0, 5)]


def test_the_slower_tokenizer_is_loaded_only_for_texts_that_need_it():
    full_tokenizer.cache_clear()
    token_ids("An ordinary sentence, made up for the test.", TOKENIZER_DIR)
    assert full_tokenizer.cache_info().currsize == 0
    token_ids("Made up, with <|endoftext|> inside.", TOKENIZER_DIR)
    assert full_tokenizer.cache_info().currsize == 1
