"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept. The stages are written as
Parquet below the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.jobs import documents
from stationpulse.llm.language_id import identify, learn_languages
from stationpulse.llm.line_dedup import remove_repeated_passages
from stationpulse.llm.mixing import mixed_documents
from stationpulse.llm.near_duplicates import near_duplicates
from stationpulse.llm.packing import pack, token_pieces
from stationpulse.llm.storage import stored

#: Text that costs more bits per byte than this in every language is no language.
MOST_BITS = 7.0


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents written in a language: those that hold a letter and do
    not look like noise to every language learnt from the labelled ones."""
    model = learn_languages(docs.select("text", "lang"))
    found = docs.select(F.struct("*").alias("row"), identify(F.col("text"), model, spark).alias("found"))
    return found.where((F.col("found.lang") != "und") & (F.col("found.bits") <= MOST_BITS)).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that stand in an earlier document, and documents of
    which nothing is left."""
    left = remove_repeated_passages(docs)
    return _measured(left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates (five-word shingles,
    80 % alike), and one of rows that repeat an id and its text. Of pairs exactly
    80 % alike about one in 800 is missed, and far fewer of closer ones."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out documents until the sources have their target weights."""
    return _measured(mixed_documents(docs, weights=[1, 2, 3]), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences of 2,048."""
    return pack(token_pieces(docs, os.environ["TOKENIZER_DIR"], length=2048), length=2048)


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with the length of their new text."""
    return docs.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in columns))
