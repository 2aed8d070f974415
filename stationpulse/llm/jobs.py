"""The operators applied to the tables of a corpus folder.

Every job takes a session and the folder and returns a lazy table. A folder
holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.language_id import identify, learn_languages
from stationpulse.llm.licenses import find_licenses
from stationpulse.llm.line_dedup import remove_repeated_passages
from stationpulse.llm.mixing import mix, taken_words
from stationpulse.llm.near_duplicates import near_duplicates
from stationpulse.llm.packing import pack, token_pieces
from stationpulse.llm.quality import judge
from stationpulse.llm.scoring import score_texts
from stationpulse.llm.sentencepieces import decode, encode


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """Deals documents into folds by a checksum of their id."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four of five folds."""
    rows = documents(spark, tables_dir).select("doc_id", "text", "lang", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"))
    model = learn_languages(rows.where("not held_out").select("text", "lang"))
    return rows.select("doc_id", "held_out", identify(F.col("text"), model, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and repetition of every document, and whether quality rules keep it."""
    return judge(documents(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that documents name, in exact phrases or in notices with errors."""
    found = find_licenses(documents(spark, tables_dir))
    phrases = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["first_word"])
    # A phrase counts in full, a notice less for each error.
    weight = F.transform("matches", lambda m: 1 - m["errors"] / F.lit(10.0))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(weight), F.lit(0.0)).alias("score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by models learnt from six of seven folds."""
    rows = documents(spark, tables_dir)
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return score_texts(rows, learn_from=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=3, similarity_percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2,048
    tokens, with a checksum of its ids. The tokenizer's folder is named by the
    environment variable ``TOKENIZER_DIR``."""
    pieces = token_pieces(documents(spark, tables_dir), os.environ["TOKENIZER_DIR"], length=2048)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), length=2048)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 in turn takes of each document."""
    return taken_words(mix(documents(spark, tables_dir), weights=[1, 2, 3], most_repeats=3)).select(
        "doc_id", "size", "source_size", "target", "taken")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "text", "removed_passages", "removed_lines")


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they give
    back. The model's folder is named by the environment variable ``TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sha256 = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return decode(encode(documents(spark, tables_dir), model_file), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"))
