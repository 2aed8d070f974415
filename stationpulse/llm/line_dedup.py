"""Removal of repeated passages by content-defined chunks of lines.

A rolling hash over neighbouring line hashes decides where a chunk ends, so a
passage is cut in the same places wherever it stands. Chunks that occur again
anywhere in the corpus are removed but for their first occurrence, after their
bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.llm.expressions import let
from stationpulse.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
NO_ID = (1 << 63) - 1


def remove_repeated_passages(documents: DataFrame, reach: int = 1, passage_words: int = 50,
                             least_words: int = 10) -> DataFrame:
    """Removes passages from documents that stand in the corpus before.

    Reads ``doc_id`` and ``text``; keeps all rows and columns. ``text`` loses
    every repeated chunk (see :func:`line_spans`) of two or more lines and
    ``least_words`` words, or of one line of ``passage_words`` words. The first
    occurrence stays: that in the smallest ``doc_id``, there the first one. Adds
    ``removed_passages`` and ``removed_lines``. A null text stays null. Rows that
    repeat a ``doc_id`` and its text are one document and stay alike; one without
    ``doc_id`` comes after all others. Columns named like an added one are replaced.
    """
    keyed = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    chunks = (
        keyed.select("doc_id", "text_key", F.split("text", "\n", -1).alias("lines"))
        .select("doc_id", "text_key", "lines", F.explode(line_spans(F.col("lines"), reach, passage_words)).alias("span"))
        .select("doc_id", "text_key", "span.start", "span.end",
                F.array_join(F.slice("lines", F.col("span.start") + 1, F.col("span.end") - F.col("span.start")), "\n").alias("chunk"))
        .where(F.regexp_count("chunk", F.lit(WORD)) >= F.when(F.col("end") - F.col("start") > 1, least_words).otherwise(passage_words))
        .withColumn("chunk_key", F.xxhash64("chunk")))

    # Grouping by the chunk itself compares the bytes; two texts under one key are left alone.
    texts = chunks.groupBy("chunk_key", "chunk").agg(
        F.count("*").alias("times"), F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first"))
    repeated = stored(texts.groupBy("chunk_key").agg(
        F.count("*").alias("texts"), F.min("first").alias("first"), F.sum("times").alias("times"))
        .where("texts = 1 and times > 1").select("chunk_key", "first"), "line_dedup")

    nth = F.dense_rank().over(Window.partitionBy("doc_id", "text_key", "chunk_key").orderBy("start"))
    spans = (
        chunks.select("doc_id", "text_key", "chunk_key", "start", "end").join(repeated, "chunk_key").withColumn("nth", nth)
        .where((F.coalesce("doc_id", F.lit(NO_ID)) != F.col("first")) | (F.col("nth") > 1))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    added = {"removed_passages": F.coalesce(F.size("spans"), F.lit(0)),
             "removed_lines": F.coalesce(F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]), F.lit(0))}
    left = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without(F.split("text", "\n", -1), F.col("spans")))
    return joined.select(*(left.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in added),
                         *(value.alias(name) for name, value in added.items()))


def line_spans(lines: Column, reach: int, passage_words: int) -> Column:
    """Where the chunks of a text lie in its lines: ``start`` and ``end`` (exclusive).

    A chunk ends after a line where the rolling hash over this line and the one
    before is smaller than at the ``reach`` lines on either side. So chunks have
    more than ``reach`` lines, and ``2 * reach + 1`` on average. A line of at least
    ``passage_words`` words is a passage by itself and always its own chunk.
    """
    hashed = F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("hash"), (F.regexp_count(line, F.lit(WORD)) >= passage_words).alias("alone")))
    rolled = let(hashed, lambda marks: F.transform(marks, lambda mark, i: F.struct(
        F.shiftright(mark["hash"], 7).bitwiseXOR(F.when(i > 0, F.get(marks, i - 1)["hash"]).otherwise(0)).alias("rolled"),
        mark["alone"].alias("alone"))))

    def ends(marks: Column) -> Column:
        def end(mark: Column, i: Column) -> Column:
            least = F.lit(True)
            for step in range(1, reach + 1):
                before = F.when(i >= step, F.get(marks, i - step)["rolled"])
                least &= F.coalesce(mark["rolled"] < before, F.lit(True))
                least &= F.coalesce(mark["rolled"] <= F.get(marks, i + step)["rolled"], F.lit(True))
            return F.when(least | mark["alone"] | F.coalesce(F.get(marks, i + 1)["alone"], F.lit(True)), i + 1)

        return F.array_compact(F.transform(marks, end))

    def spans(ends: Column) -> Column:
        return F.transform(ends, lambda end, k: F.struct(
            F.when(k > 0, F.get(ends, k - 1)).otherwise(0).alias("start"), end.alias("end")))

    return let(let(rolled, ends), spans)


def _without(lines: Column, spans: Column) -> Column:
    """The lines outside the spans (sorted, apart), as text."""
    def kept(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(lines)))
        return F.flatten(F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")),
                                     lambda gap: F.slice(lines, gap["a"] + 1, gap["b"] - gap["a"])))

    return F.array_join(let(lines, kept), "\n")

