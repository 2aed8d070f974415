"""Language-model scores of documents.

The model is a weighted automaton over words. Every word that was learnt is a
state, with an arc for each word seen after it; any other word is reached over a
failure arc, by its own chance. A text is read once from left to right.

States and arcs grow with the corpus and are never gathered in one place.
Documents are read in chunks. Each chunk sends the keys of its distinct words
and pairs, and how often it teaches them, to the tasks that count these; the
same tasks answer with the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.arrays import pack, unpack
from stationpulse.llm.storage import stored
from stationpulse.llm.words import scramble, slices, text_bytes, word_hashes

#: Stands for the end of a text among the words.
END = np.uint64(0x656E64)
#: How many words a state draws from the words' own chances, beside those seen after it.
PRIOR_WORDS = 1000
#: Words of the corpus for each task that counts words, and for each that counts pairs.
TASK_WORDS = 4_000_000
#: Bytes of text that a task reads at a time.
CHUNK_BYTES = 8 << 20


def score_texts(documents: DataFrame, learn_from: Column, prior_words: float = PRIOR_WORDS) -> DataFrame:
    """Scores texts by models learnt from the rows where ``learn_from`` holds.

    Reads ``doc_id`` and ``text``. Tokens are words (white space separates them,
    A-Z counts as a-z) and one end for each text; a null text is empty. Returns
    for each row ``doc_id``, ``n_tokens``, ``n_known`` (tokens that were learnt),
    ``train_tokens`` (tokens learnt from), ``base_score`` (log10 of the tokens'
    own chances, from counts plus one; all words never learnt are one) and
    ``score`` (log10 of the text's chance under the automaton). Null and repeated
    ids are scored row by row.

    After a word seen c times, another has the chance (times it followed +
    ``prior_words`` * its own chance) / (c + ``prior_words``).
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    tasks = (rows.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0) // TASK_WORDS + 1

    chunks = stored(rows.mapInArrow(_chunks, "chunk long, doc_ids array<long>, learnt array<boolean>, sizes array<long>, words binary, tokens binary"),
                    "scoring")
    answers = stored(chunks.select("chunk", "learnt", "sizes", "words", "tokens")
                     .mapInArrow(lambda batches: _asked(batches, tasks), "chunk long, task long, keys binary, counts binary")
                     .groupBy("task").applyInArrow(_answer, "chunk long, task long, counts binary, distinct long, total long"), "scoring")
    seen = answers.where(F.col("task") < tasks).agg(F.sum("distinct").alias("distinct"), F.sum("total").alias("total")).first()
    total, whole = seen["total"] or 0, (seen["total"] or 0) + (seen["distinct"] or 0) + 1
    return (chunks.select("chunk", "doc_ids", "sizes", "words", "tokens").groupBy("chunk")
            .cogroup(answers.select("chunk", "task", "counts").groupBy("chunk"))
            .applyInArrow(lambda own, answers: _scores(own, answers, whole, prior_words),
                          "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of documents with its sorted distinct words (an end after each
    text) and its tokens as places among these."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in (part for whole in batches for part in slices(whole, limit=CHUNK_BYTES)):
        hashes, first = word_hashes(*text_bytes(batch.column("text")))
        words, tokens = np.unique(np.insert(hashes, first[1:], END), return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([chunk], pa.int64()), "doc_ids": pa.array([batch.column("doc_id")], pa.list_(pa.int64())),
            "learnt": pa.array([batch.column("learnt")], pa.list_(pa.bool_())), "sizes": pa.array([np.diff(first) + 1], pa.list_(pa.int64())),
            "words": pa.array([_pack_keys(words)], pa.binary()), "tokens": pa.array([pack(tokens.astype(np.uint32))], pa.binary())})
        chunk += 1


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack([packed], np.uint64), dtype=np.uint64)


def _pairs(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of the distinct pairs of a token and the one before it (an
    end stands before each text), the places of both words, and for each token
    the place of its pair."""
    before = np.concatenate(([np.searchsorted(words, END)], tokens[:-1]))
    codes, at = np.unique(before << 32 | tokens, return_inverse=True)
    first, second = codes >> 32, codes & 0xFFFFFFFF
    keys = scramble(words[first] * np.uint64(0x9E3779B97F4A7C15) + words[second])
    order = np.argsort(keys)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return keys[order], first[order], second[order], place[at]


def _asked(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """The words and the pairs of each chunk with how often they are learnt from
    it, dealt to tasks by ranges of their keys. Those for pairs come after those
    for words."""
    steps = np.array([k * 2 ** 64 // tasks for k in range(1, tasks)], dtype=np.uint64)
    schema = pa.schema([("chunk", pa.int64()), ("task", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    for row in (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
        words, tokens = _unpack_keys(row["words"]), unpack([row["tokens"]], np.uint32).astype(np.int64)
        learnt = np.repeat(np.array(row["learnt"], dtype=bool), row["sizes"])
        pairs, _, _, place = _pairs(words, tokens)
        for first, keys, own in ((0, words, tokens), (tasks, pairs, place)):
            counts = np.bincount(own[learnt], minlength=len(keys)).astype(np.uint32)
            ends = [0, *np.searchsorted(keys, steps), len(keys)]
            yield pa.RecordBatch.from_pylist([
                {"chunk": row["chunk"], "task": first + k, "keys": _pack_keys(keys[a:b]), "counts": pack(counts[a:b])}
                for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a], schema)


def _answer(asked: pa.Table) -> pa.Table:
    """Adds up the counts of all chunks and answers each with those of its keys."""
    keys = [_unpack_keys(packed) for packed in asked["keys"].to_pylist()]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, weights=unpack(asked["counts"].to_pylist(), np.uint32), minlength=len(known)).astype(np.int64)
    ends = np.cumsum([len(own) for own in keys])
    once = np.arange(len(keys)) == 0
    return pa.table({
        "chunk": asked["chunk"], "task": asked["task"], "counts": pa.array([pack(counts[own]) for own in np.split(at, ends[:-1])], pa.binary()),
        "distinct": once * np.count_nonzero(counts), "total": once * counts.sum()})


def _scores(own: pa.Table, answers: pa.Table, whole: int, prior_words: float) -> pa.Table:
    """Reads a chunk's documents with the counts of their words and pairs."""
    words, tokens = _unpack_keys(own["words"][0].as_py()), unpack(own["tokens"].to_pylist(), np.uint32).astype(np.int64)
    sizes = own["sizes"][0].values.to_numpy()
    _, first, second, place = _pairs(words, tokens)
    counts = unpack(answers.sort_by("task")["counts"].to_pylist(), np.int64)
    times, pair_times = counts[:len(words)], counts[len(words):]
    chance = (times + 1) / whole
    weight = np.log10((pair_times + prior_words * chance[second]) / (times[first] + prior_words))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    add = lambda values: np.bincount(owner, weights=values, minlength=len(sizes))
    return pa.table({"doc_id": own["doc_ids"][0].values, "n_tokens": sizes, "n_known": add(times[tokens] > 0).astype(np.int64),
                     "base_score": add(np.log10(chance)[tokens]), "score": add(weight[place])})
