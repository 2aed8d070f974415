"""Numbering rows in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.llm.storage import stored


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds each row's ``place`` in its group (from 0) and the group's ``size``.

    Rows are dealt to tasks by ranges of ``group`` and ``order``, so a large group
    spans many tasks. Each task numbers its own rows, after those that the
    earlier tasks have of the group. Group columns must not be null.
    """
    dealt = stored(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()), "numbering")
    key, whole = [*group, "range"], Window.partitionBy(*group)
    counts = dealt.groupBy(*key).count().select(
        *key, (F.sum("count").over(whole.orderBy("range")) - F.col("count")).alias("earlier"), F.sum("count").over(whole).alias("size"))
    own = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return (dealt.withColumn("place", own).join(counts, key)
            .select(*rows.columns, (F.col("earlier") + F.col("place")).alias("place"), "size"))
