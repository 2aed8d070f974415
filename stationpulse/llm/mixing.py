"""Mixing sources to target weights by sampling fixed-length blocks.

The words of each source form one long sequence, cut into blocks of fixed
length. Output slots are dealt to shards at random, so the number of blocks a
shard takes from a source is a multinomial draw, and each slot reads a block
through a pseudorandom permutation of the source's block indexes: no block is
read once more before all others have been.

The permutation is a swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each
round pairs up the indexes and swaps half of the pairs, by a hash. It permutes
any number of indexes, and each one is found without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.llm.expressions import let
from stationpulse.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source whose places are worked out by one task at a time.
STRETCH_ROWS = 20_000
#: Slots that one task makes.
TASK_SLOTS = 100_000
#: Rounds of the shuffle. Each halves how much an index still tells of its slot.
SHUFFLE_ROUNDS = 32


def n_words(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int = 3) -> DataFrame:
    """The number of words that a mix takes from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, weigh ``weights`` in turn and share as many
    words as all have. A target stops at ``most_repeats`` times the source's
    size, and what lies above is shared again by weight. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = F.col("cap") / F.col("weight")
    before = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", most_repeats * F.col("source_size"))
        # If the sources before this one end at their caps, the others get this much per weight.
        .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        # The first source that this does not fill has the right share, and later ones a smaller one.
        .withColumn("level", F.max(F.when(F.col("share") <= ratio, F.col("share"))).over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))))
        .select("source", "source_size", "target"))


def mix(documents: DataFrame, weights: list[int], most_repeats: int = 3, block_words: int = 64,
        shards: int = 64, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draws a mix of the documents' words in which sources have their targets.

    Reads ``doc_id``, ``source`` and ``text``. Returns two tables:

    - one row per document: ``doc_id``, ``text_key`` (a hash of its text), ``size``
      (its words), ``source``,
      ``source_size``, ``target`` (see :func:`source_targets`) and ``place``,
      where its words begin among those of its source;
    - the pieces that the mix reads: ``doc_id``, ``source``, ``place``,
      ``piece_start``, ``piece_words`` (words of the document), ``times`` (how
      often it is read) and ``shards`` (the output shard of each reading).

    The same input and ``seed`` give the same mix. Each source's words are
    within one block of its target, and no word is read more than
    ``most_repeats`` times. Null and empty texts have no words and no pieces;
    a null source is a source. Rows that repeat a ``doc_id`` count one by one.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"),
                            n_words(F.col("text")).alias("size"))
    rows = stored(rows, "mixing")  # narrow, so texts are read once
    found = rows.agg(F.count("*"), F.sum("size")).first()
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(found[0] // STRETCH_ROWS + 1)))

    stretches = rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    sources = source_targets(stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size")), weights, most_repeats)
    places = (
        stretches.withColumn("begin", F.sum("stretch_size").over(Window.partitionBy("source").orderBy("stretch")) - F.col("stretch_size"))
        .join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select(F.col("source").alias("s"), F.col("stretch").alias("k"), "begin", "source_size", "target"))
    within = Window.partitionBy("source", "stretch").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("end", F.sum("size").over(within))
        .join(places, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("k")))
        .select("doc_id", "text_key", "size", "source", "source_size", "target", (F.col("begin") + F.col("end") - F.col("size")).alias("place")))

    block = F.lit(block_words)
    last = F.col("place") + F.col("size") - 1
    cut = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("place") / block), F.floor(last / block))))
        .withColumn("from", F.greatest("place", F.col("block") * block))
        .select("doc_id", "source", "place", "block", (F.col("from") - F.col("place")).alias("piece_start"),
                (F.least(last + 1, (F.col("block") + 1) * block) - F.col("from")).alias("piece_words")))
    # The planner takes the readings for as few as the sources, so it is told not to broadcast them.
    readings = _readings(sources, block_words, shards, seed, (found[1] or 0) // block_words // TASK_SLOTS + 1).hint("merge")
    pieces = (
        cut.join(readings.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("index")))
        .select("doc_id", "source", "place", "piece_start", "piece_words", "times", "shards"))
    return placed, pieces


def _readings(sources: DataFrame, block_words: int, shards: int, seed: int, tasks: int) -> DataFrame:
    """How often the mix reads each block of each source, and into which shards."""
    group_slots = TASK_SLOTS // 10
    slots = (
        sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
        .where("slots > 0")
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / group_slots))))
        .repartition(tasks, "source", "group")
        .withColumn("slot", F.explode(F.sequence(F.col("group") * group_slots,
                                                 F.least(F.col("slots"), (F.col("group") + 1) * group_slots) - 1))))
    index = shuffled(F.pmod(F.col("slot"), F.col("blocks")), F.col("blocks"), F.xxhash64("source", F.lit(seed)))
    shard = F.pmod(F.xxhash64("source", "slot", F.lit(seed)), F.lit(shards)).cast("int")
    return (slots.select("source", index.alias("index"), shard.alias("shard"))
            .groupBy("source", "index").agg(F.count("*").alias("times"), F.sort_array(F.collect_list("shard")).alias("shards")))


def shuffled(index: Column, size: Column, key: Column) -> Column:
    """Where an index from 0 to ``size - 1`` goes in the permutation of a key."""
    def swapped(index: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - index, size)
        return F.when(F.xxhash64(key, turn, F.greatest(index, other)) % 2 == 0, other).otherwise(index)

    return F.aggregate(F.array(*map(F.lit, range(SHUFFLE_ROUNDS))), index.cast("long"), swapped)


def by_shard(mixed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The pieces that each output shard reads: ``shard``, ``doc_id``, ``source``,
    ``piece_start`` and ``piece_words``, once for each reading."""
    return mixed[1].select(F.explode("shards").alias("shard"), "doc_id", "source", "piece_start", "piece_words")


def taken_words(mixed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The documents of a mix with ``taken``, the words it reads of each,
    repeats counted."""
    documents, pieces = mixed
    read = pieces.groupBy(F.col("source").alias("s"), F.col("place").alias("p")).agg(
        F.sum(F.col("piece_words") * F.col("times")).alias("read"))
    # A text without words shares its place with the next one.
    return (documents.join(read, F.col("source").eqNullSafe(F.col("s")) & (F.col("place") == F.col("p")), "left")
            .withColumn("taken", F.coalesce(F.when(F.col("size") > 0, F.col("read")), F.lit(0))).drop("s", "p", "read"))


def mixed_documents(documents: DataFrame, weights: list[int], most_repeats: int = 3, block_words: int = 256) -> DataFrame:
    """The documents of a mix, each as often as the mix reads it.

    Keeps the columns of ``documents``. A document comes whole for each time that
    all its words are read, and once more with the words that are read one time
    more. One that is not read, as texts without words, is left out. Rows that
    repeat a ``doc_id`` and its text are read alike.
    """
    placed, pieces = mix(documents, weights, most_repeats, block_words)
    parts = pieces.groupBy(F.col("source").alias("s"), F.col("place").alias("p")).agg(
        F.sort_array(F.collect_list(F.struct("piece_start", "piece_words", "times"))).alias("pieces"))
    read = (placed.where("size > 0").join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("place") == F.col("p")))
            .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
            .agg(F.min(F.struct("place", "size", "pieces")).alias("read")))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), F.col("text").alias("whole"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(read, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    pieces_read = F.col("read.pieces")
    covered = F.aggregate(pieces_read, F.lit(0).cast("long"), lambda n, p: n + p["piece_words"])
    times = F.when(covered == F.col("read.size"), F.array_min(F.transform(pieces_read, lambda p: p["times"]))).otherwise(0)
    more = F.filter(pieces_read, lambda p: p["times"] > F.col("times"))
    words = F.regexp_extract_all("whole", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = let(words, lambda words: F.array_join(F.flatten(F.transform(F.col("more"), lambda p: F.slice(
        words, (p["piece_start"] + 1).cast("int"), p["piece_words"].cast("int")))), ""))
    texts = F.concat(F.array_repeat("whole", F.col("times").cast("int")), F.when(F.size("more") > 0, F.array(part)).otherwise(F.array()))
    return (joined.withColumn("times", times).withColumn("more", more).select("row", F.explode(texts).alias("text"))
            .select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns)))
