"""SentencePiece ids of documents, and their texts back from the ids.

A model whose pieces never hold a letter before a white-space marker cannot
merge across the beginning of a marked word. So each distinct marked word of
the corpus is segmented once, and documents take the ids of their words by
position.

Documents are read in chunks. A chunk keeps its distinct words and, for each
position, the place of its word among them. The words go to the part of the
word table that their hash names, are segmented there, and their ids return to
the chunk. Chunks are stored in buckets, so the places of their words stay where
they are and only words and ids move.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from stationpulse.llm.arrays import pack, spans, unpack
from stationpulse.llm.storage import stored_by
from stationpulse.llm.words import slices

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
#: Bytes of text that a task reads at a time.
CHUNK_BYTES = 8 << 20
#: Bytes of text for each part of the word table.
PART_BYTES = 32 << 20
#: Buckets of stored chunks: about one for each chunk, up to this number.
MOST_BUCKETS = 10_000
#: How hard words and places are compressed: they are most of what a job writes.
LEVEL = 9


@lru_cache(maxsize=1)
def model(model_file: str) -> SentencePieceProcessor:
    """Loads a model and checks that words can be segmented one by one."""
    loaded = SentencePieceProcessor(model_file=model_file)
    crossing = any(MARKER in loaded.id_to_piece(i).lstrip(MARKER) for i in range(len(loaded)))
    if crossing or loaded.normalize("a") != MARKER + "a" or loaded.piece_to_id(MARKER) == loaded.unk_id():
        raise ValueError(f"{model_file}: pieces cross white space, or words do not begin with a marker")
    return loaded


def segment(words: list[str], model_file: str) -> list[list[int]]:
    """The ids of marked words."""
    loaded = model(model_file)
    # The library puts a marker before what it encodes, but not before nothing.
    ids = loaded.encode([word[1:] for word in words], num_threads=1)
    alone = [loaded.piece_to_id(MARKER)]
    return [alone if word == MARKER else found for word, found in zip(words, ids)]


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """The ids of whole texts, as the library's ``encode`` gives them, and an end id.

    Reads ``doc_id`` and ``text`` and returns ``doc_id`` and ``ids`` for each
    row. A null or empty text has the end id only. Null and repeated ids are
    kept row by row. The model's file must be readable on every executor.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = size // PART_BYTES + 1, min(size // CHUNK_BYTES + 1, MOST_BUCKETS)
    chunks = stored_by(rows.mapInArrow(lambda batches: _chunks(batches, model_file, parts),
                                       "chunk long, part long, words binary, doc_ids array<long>, sizes array<long>, places binary, groups binary"),
                       "sentencepieces", "chunk", buckets)
    answers = chunks.where("part is not null").select("chunk", "part", "words").groupBy("part").applyInArrow(
        lambda asked: _word_table(asked, model_file), "chunk long, part long, lengths binary, ids binary")
    return (chunks.where("part is null").select("chunk", "doc_ids", "sizes", "places", "groups").groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInArrow(
                lambda own, answers: _joined(own, answers, model_file), "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds the ``text`` that the library's ``decode`` gives for ``ids``; null for null."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            decoded = [model(model_file).decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(texts, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def _chunks(batches: Iterator[pa.RecordBatch], model_file: str, parts: int) -> Iterator[pa.RecordBatch]:
    """For each chunk of documents a row with the places of their words, and
    its distinct words in a row for each part of the word table."""
    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("words", pa.binary()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("places", pa.binary()), ("groups", pa.binary())])
    chunk = TaskContext.get().partitionId() << 32
    for batch in (part for whole in batches for part in slices(whole, limit=CHUNK_BYTES)):
        known: dict[str, int] = {}
        sizes, places = [], []
        for text in batch.column("text").to_pylist():
            words = MARKED_WORD.findall(model(model_file).normalize(text or ""))
            sizes.append(len(words))
            places.append(np.fromiter((known.setdefault(word, len(known)) for word in words), np.uint32, len(words)))
        words, places = sorted(known), np.concatenate(places)
        first = np.fromiter((known[word] for word in words), np.int64, len(words))
        part = np.fromiter((xxhash.xxh3_64_intdigest(word) % parts for word in words), np.int64, len(words))
        # Frequent words have low places, and words seen about as often are in alphabetical order, which saves space.
        rarity = 32 - np.frexp(np.bincount(places, minlength=len(words))[first])[1]
        order = np.lexsort((part, rarity))
        place = np.empty(len(order), dtype=np.uint32)
        place[first[order]] = np.arange(len(order), dtype=np.uint32)
        groups = np.bincount(rarity * parts + part, minlength=33 * parts).astype(np.uint32)
        rows = [{"chunk": chunk, "doc_ids": batch.column("doc_id").to_pylist(), "sizes": sizes,
                 "places": pack(place[places], LEVEL), "groups": pack(groups)}]
        order = np.lexsort((rarity, part))
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        # Marked words hold no spaces.
        rows += [{"chunk": chunk, "part": k, "words": pack(np.frombuffer(" ".join(words[i] for i in order[a:b]).encode(), np.uint8), LEVEL)}
                 for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        yield pa.RecordBatch.from_pylist(rows, schema)
        chunk += 1


def _word_table(asked: pa.Table, model_file: str) -> pa.Table:
    """Segments the distinct words of one part of the table, and answers each
    chunk with the ids of its words, in their order."""
    known: dict[str, int] = {}
    places = [np.array([known.setdefault(word, len(known)) for word in unpack([packed], np.uint8).tobytes().decode().split(" ")])
              for packed in asked["words"].to_pylist()]
    words, lengths, ids = list(known), [], []
    for a in range(0, len(words), 20_000):
        found = segment(words[a:a + 20_000], model_file)
        lengths.append(np.array([len(one) for one in found]))
        ids.append(np.fromiter((i for one in found for i in one), np.int32, lengths[-1].sum()))
    lengths, ids = np.concatenate(lengths), np.concatenate(ids)
    begins = np.cumsum(lengths) - lengths
    return pa.table({
        "chunk": asked["chunk"], "part": asked["part"],
        "lengths": pa.array([pack(lengths[own].astype(np.uint32)) for own in places], pa.binary()),
        "ids": pa.array([pack(ids[spans(begins[own], lengths[own])]) for own in places], pa.binary())})


def _joined(own: pa.Table, answers: pa.Table, model_file: str) -> pa.Table:
    """The ids of each document of a chunk, from those of its words."""
    answers = answers.sort_by("part")
    ids, lengths = unpack(answers["ids"].to_pylist(), np.int32), unpack(answers["lengths"].to_pylist(), np.uint32).astype(np.int64)
    # Answers come by part and then by rarity, and places count by rarity and then by part.
    groups = unpack(own["groups"].to_pylist(), np.uint32).astype(np.int64).reshape(33, -1)
    before = (np.cumsum(groups.T).reshape(groups.T.shape) - groups.T).T
    order, begins = spans(before.ravel(), groups.ravel()), np.cumsum(lengths) - lengths
    # The end of a text is one more word, which every document has last.
    begins, lengths = np.append(begins[order], len(ids)), np.append(lengths[order], 1)
    ids = np.append(ids, np.int32(model(model_file).eos_id()))
    sizes = own["sizes"][0].values.to_numpy()
    places = np.insert(unpack(own["places"].to_pylist(), np.uint32).astype(np.int64), np.cumsum(sizes), len(lengths) - 1)
    ends = np.concatenate(([0], np.cumsum(lengths[places])))[np.concatenate(([0], np.cumsum(sizes + 1)))]
    return pa.table({"doc_id": own["doc_ids"][0].values,
                     "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[spans(begins[places], lengths[places])]))})
