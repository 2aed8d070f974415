"""Exact nearest-rank percentiles per group, without gathering a group.

``percentile_disc`` keeps every distinct value of a group in one buffer, and a
window over a group sorts it in one task; neither survives a group that holds
a third of all rows. This radix select instead finds the k-th smallest value
of each group in four counting passes over 16-bit digits of the value's
offset from the group minimum. Each pass is an aggregation (map-side
combined) plus a window over at most 65,536 digit counts per group, and
keeps only the rows that share the chosen prefix, so no task ever holds more
than one group's digit histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DIGIT_BITS = 16
_LEVELS = 4  # 4 x 16 bits covers any offset below 2^63


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                             probs: Sequence[float], names: Sequence[str],
                             checkpoint: bool = True) -> DataFrame:
    """For each group of ``keys``, the smallest ``value`` (a bigint column)
    such that at least ``p`` of the group's values are at most it, for each
    ``p`` in ``probs``; returned as columns ``names``. Null values are
    ignored.

    With ``checkpoint`` (the default) the narrow ``(keys, value)`` table is
    written once to the checkpoint folder, so the counting passes read it
    instead of recomputing the input, and only as many 16-bit passes run as
    the widest group's value range needs."""
    keys = list(keys)
    base = (df.select(*keys, F.col(value).cast("bigint").alias("_v"))
            .where(F.col("_v").isNotNull()))
    if checkpoint:
        base = base.checkpoint()
    stats = (base.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
                  F.max("_v").alias("_hi"))
             .withColumn("_bits", F.length(F.bin(F.col("_hi") - F.col("_lo"))).cast("int")))
    if checkpoint:
        stats = stats.checkpoint()
        widest = stats.agg(F.max("_bits")).first()[0] or 1
        levels = max(1, -(-widest // _DIGIT_BITS))
    else:
        levels = _LEVELS
    wanted = F.array(*[F.struct(F.lit(i).alias("_pi"), F.lit(float(p)).alias("_p"))
                       for i, p in enumerate(probs)])
    state = (stats.select(*keys, "_n", "_lo", "_bits", F.inline(wanted))
             .select(*keys, "_pi", "_lo", "_bits",
                     F.greatest(F.lit(1), F.ceil(F.col("_p") * F.col("_n"))).cast("bigint").alias("_rank"),
                     F.lit(0).cast("bigint").alias("_prefix"),
                     F.lit(63).alias("_prev_shift")))
    for level in range(levels):
        shift = F.greatest(F.col("_bits") - F.lit(_DIGIT_BITS * (level + 1)), F.lit(0)).cast("int")
        cand = (base.join(state, keys)
                .withColumn("_u", F.col("_v") - F.col("_lo"))
                .where(F.expr("shiftright(_u, _prev_shift)") == F.col("_prefix"))
                .withColumn("_shift", shift)
                .withColumn("_d", F.expr("shiftright(_u, _shift)")))
        counts = (cand.groupBy(*keys, "_pi", "_lo", "_bits", "_rank", "_shift", "_d")
                  .agg(F.count(F.lit(1)).alias("_c")))
        order = (Window.partitionBy(*keys, "_pi").orderBy("_d")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        counts = counts.withColumn("_cum", F.sum("_c").over(order))
        chosen = counts.where((F.col("_cum") >= F.col("_rank"))
                              & (F.col("_cum") - F.col("_c") < F.col("_rank")))
        state = chosen.select(*keys, "_pi", "_lo", "_bits",
                              (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank"),
                              F.col("_d").alias("_prefix"),
                              F.col("_shift").alias("_prev_shift"))
    found = state.select(*keys, "_pi", (F.col("_lo") + F.col("_prefix")).alias("_value"))
    return found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("_value"))).alias(n)
          for i, n in enumerate(names)])
