"""Quality rules for documents, with the perplexity of their letters.

Plain rules reject short and repetitive texts. For the others a modified
Kneser-Ney model, counted over all distinct texts, tells how surprising a text's
letters are: noise lies far above what is usual in a language, and monotonous
text far below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.storage import stored
from stationpulse.llm.words import runs, scramble, slices, text_bytes, word_hashes

ORDER = 4
#: Bytes are read as 64 signs, so there are at most 64 ** 4 n-grams in any corpus.
SIGNS = 64
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double"


def _sign_table() -> np.ndarray:
    """The sign of each byte: letters without case, digits as one, white space
    as one, other ASCII signs in four kinds, and the bytes of other letters by
    their last five bits."""
    table = np.zeros(256, dtype=np.uint32)
    for byte in range(128):
        char = chr(byte)
        table[byte] = (1 + ord(char.lower()) - ord("a") if char.isalpha() else 27 if char.isdigit() else 0 if char.isspace()
                       else 28 if char in ".,;:!?" else 29 if char in "'\"()-" else 30 if char in "#*$%&|<>=+/\\_@~^" else 31)
    table[128:] = 32 + np.arange(128) % 32
    return table


_SIGN = _sign_table()


def judge(documents: DataFrame, spread: float = 6.0, noise: float = 3.0) -> DataFrame:
    """Measures each text and tells whether it is kept.

    Reads ``doc_id``, ``text`` and ``lang``. Words are runs without white space.
    Returns for each row ``doc_id``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words inside runs of five
    that occur twice or more), ``base_failed`` (fewer than 10 words, or over 20 %
    of them repeated), ``bits`` (per character under the model) and ``kept``.

    A text is kept if it meets the plain rules and its bits lie within a band
    around its language's median: ``spread`` times the distance from the median
    to the lower or upper quartile of that language, and at least ``noise`` by
    the root of the number of words, as a short text varies more by chance.
    The model, the median and the quartiles count copies of a text once.
    Null texts have no words; a null language is one of its own.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    spark = documents.sparkSession
    grams = rows.select("text", F.xxhash64("text").alias("copy")).dropDuplicates(["copy"]).select("text").mapInArrow(_grams, "code int, count long").groupBy("code").agg(F.sum("count").alias("count"))
    shared = spark.sparkContext.broadcast(kneser_ney(*_columns(grams)))

    @F.arrow_udf(FACTS)
    def measured(texts: pa.Array) -> pa.Array:
        table = _costs(shared)
        parts = [_measure(part.column("text"), table) for part in slices(pa.record_batch([texts], ["text"]))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(n, pa.int64()) for n in _COUNTS] + [("bits", pa.float64())]))

    facts = stored(rows.select("doc_id", "lang", F.xxhash64("text").alias("copy"), measured("text").alias("fact"))
                   .select("doc_id", "lang", "copy", "fact.*")
                   .withColumn("base_failed", _fails()), "quality")
    texts = facts.where(~F.col("base_failed")).groupBy("lang", "copy").agg(F.min("bits").alias("bits"))
    bands = texts.groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("bits", [0.25, 0.5, 0.75], 1000).alias("q"))
    low, middle, high = (F.col("q")[k] for k in range(3))
    chance = noise / F.sqrt(F.greatest("n_words", F.lit(1)))
    fits = F.col("bits").between(middle - F.greatest(spread * (middle - low), chance),
                                 middle + F.greatest(spread * (high - middle), chance))
    return (facts.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "bits", "kept"))


def _fails() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _columns(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = grams.toArrow()
    codes, counts = (table.column(k).to_numpy().astype(np.int64) for k in range(2))
    order = np.argsort(codes)
    return codes[order], counts[order]


def _codes(data: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, four signs in 24 bits."""
    signs = _SIGN[data]
    codes = signs.copy()
    for k in range(1, ORDER):
        codes[k:] |= signs[:-k] << np.uint32(6 * k)
    return codes


def _inner(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which bytes have a whole n-gram of their own text before them."""
    inner = np.ones(size, dtype=bool)
    for k in range(ORDER - 1):
        at = bounds[:-1] + k
        inner[at[at < bounds[1:]]] = False
    return inner


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        data, bounds = text_bytes(batch.column("text"))
        codes, counts = np.unique(_codes(data)[_inner(bounds, len(data))], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(counts.astype(np.int64))], ["code", "count"])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """A modified Kneser-Ney model from the sorted n-grams and their counts.

    Returns the n-grams with the part of their chance that is their own, and for
    every context the share left to shorter contexts and what these say. Shorter
    n-grams count by how many different signs stand before them.
    """
    levels = [(codes, counts)]
    for length in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & (SIGNS ** length - 1), return_counts=True))
    chance = np.full(SIGNS, 1 / SIGNS)
    for length, (grams, times) in enumerate(reversed(levels), start=1):
        contexts = grams // SIGNS
        total = np.bincount(contexts, weights=times, minlength=SIGNS ** (length - 1))
        discount = _discounts(times)[np.minimum(times, 3)]
        freed = np.bincount(contexts, weights=discount, minlength=len(total))
        left = np.where(total > 0, freed / np.maximum(total, 1), 1)
        own = (times - discount) / total[contexts]
        if length == ORDER:
            return grams.astype(np.uint32), own.astype(np.float32), left.astype(np.float32), chance.astype(np.float32)
        shorter = np.tile(chance.reshape(-1, SIGNS), (SIGNS if length > 1 else 1, 1))
        chance = (left[:, None] * shorter).ravel()
        chance[grams] += own


def _discounts(times: np.ndarray) -> np.ndarray:
    """What counts of 1, 2, and 3 or more give to unseen n-grams (index 0 unused)."""
    n = np.bincount(np.minimum(times, 5), minlength=6).astype(float)
    if not n[1:5].all():
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0, *np.clip([k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.8])])


@lru_cache(maxsize=1)
def _costs(shared) -> np.ndarray:
    """The bits of each of the possible n-grams, laid out once in each worker."""
    grams, own, left, shorter = shared.value
    chance = (left.reshape(SIGNS, -1, 1) * shorter.reshape(1, -1, SIGNS)).ravel()
    chance[grams] += own
    np.log2(chance, out=chance)
    return np.negative(chance, out=chance)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _measure(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    data, bounds = text_bytes(texts)
    hashes, first = word_hashes(data, bounds, lower=False)
    character = (data & 0xC0) != 0x80
    space = np.isin(data, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
    inner = _inner(bounds, len(data))
    bits, letters = _sums(np.where(inner, costs[_codes(data)], 0), bounds), _sums(inner, bounds)
    columns = [np.diff(first), _sums(character & ~space, bounds), _sums(_IS_SYMBOL[data], bounds),
               np.array([_repeated_lines(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], dtype=np.int64),
               _repeated_words(hashes, first)]
    rate = pa.array(np.divide(bits, letters, out=np.full(len(bits), np.nan), where=letters > 0), from_pandas=True)
    return pa.StructArray.from_arrays([*(pa.array(c.astype(np.int64)) for c in columns), rate], [*_COUNTS, "bits"])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=kind)))[bounds])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words inside runs of five that occur again in it."""
    windows = runs(hashes, WINDOW)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(owner[:len(windows)] == owner[WINDOW - 1:]) if len(windows) else np.zeros(0, dtype=np.int64)
    keys = windows[whole] ^ scramble(owner[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    keys = keys[order]
    same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
    again = whole[order[same[1:] | same[:-1]]] if len(keys) else whole
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    change[again] += 1
    np.subtract.at(change, again + WINDOW, 1)
    return _sums(np.cumsum(change[:-1]) > 0, first)
