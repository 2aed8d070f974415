"""Language identification by prediction by partial matching.

Every language has byte statistics over contexts of up to three bytes. They are
learnt once and then frozen; a text is given to the language that would write it
in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.byte_model import GRAM_SCHEMA, ByteModel, gram_rows, learn
from stationpulse.llm.words import slices

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


class LanguageModel:
    """The learnt languages and their byte statistics."""

    def __init__(self, languages: list[str], model: ByteModel):
        self.languages, self.model = languages, model


def learn_languages(labelled: DataFrame, sample_documents: int = 400) -> LanguageModel:
    """Learns from labelled documents (``text``, ``lang``).

    About ``sample_documents`` whole documents of each language are read, chosen
    by a hash of their text; all of them if there are fewer. Copies of a text
    count once in each language. Rows without text or language are left out.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null").withColumn("copy", F.xxhash64("text"))
    counts = {row["lang"]: row["count"] for row in rows.select("lang", "copy").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], ByteModel([], 1))
    known = F.create_map(*(F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, sample_documents / counts[lang])))
    chosen = rows.where(F.pmod("copy", F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]).dropDuplicates(["lang", "copy"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            texts = _bytes(batch.column("text"))
            for label in np.unique(labels):
                yield gram_rows(label, [texts[i] for i in np.flatnonzero(labels == label)])

    grams = chosen.select("text", known[F.col("lang")].alias("label")).mapInArrow(count, GRAM_SCHEMA)
    return LanguageModel(languages, learn(grams, len(languages)))


def identify(text: Column, model: LanguageModel, session) -> Column:
    """The language of a whole text: ``lang`` (``und`` for null or a text
    without a letter), ``score`` (its share among the learnt languages, 0 to 1)
    and ``bits`` (per byte, null for ``und``)."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits double")
    def found(texts: pa.Array) -> pa.Array:
        parts = [_identified(part.column("text"), shared.value) for part in slices(pa.record_batch([texts], ["text"]))]
        columns = [np.concatenate([p[k] for p in parts]) if parts else [] for k in range(3)]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64(), from_pandas=True)],
            ["lang", "score", "bits"])

    return found(text)


def _bytes(texts: pa.Array) -> list[bytes]:
    return [(text or "").lower().encode() for text in texts.to_pylist()]


def _identified(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    readable = np.array([bool(model.languages and text and LETTER.search(text)) for text in texts.to_pylist()], dtype=bool)
    languages, score, rate = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), np.full(len(texts), np.nan)
    if readable.any():
        own = [text for text, fit in zip(_bytes(texts), readable) if fit]
        bits = model.model.bits(own)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        languages[readable] = np.array(model.languages, dtype=object)[best]
        score[readable] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        rate[readable] = least / [len(text) for text in own]
    return languages, score, rate
