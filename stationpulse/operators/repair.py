"""Mending of readings whose town, position or capacity is missing or misspelt,
so that they stay in town reports and maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.numbers import decimal_value
from stationpulse.sources.readings import distinct_readings, distinct_wide_readings


def _town_names(readings: DataFrame) -> DataFrame:
    """The town that each ``commune`` means, under its most frequent spelling, ties
    to the smaller one. Towns that differ only by case are one."""
    trimmed = F.regexp_replace("commune", r"^\s+|\s+$", "")
    spellings = (distinct_readings(readings, "commune").groupBy("commune").count()
                 .withColumn("spelling", trimmed).where("spelling != ''").withColumn("folded", F.upper("spelling"))
                 .withColumn("readings", F.sum("count").over(Window.partitionBy("folded", "spelling"))))
    most = F.min(F.struct(-F.col("readings"), "spelling")).over(Window.partitionBy("folded"))
    return spellings.select("commune", most.getField("spelling").alias("town"))


def repaired_readings(readings: DataFrame) -> DataFrame:
    """Each reading once, with all its columns and the mended ``town``,
    ``position`` (``lat`` and ``lng`` as numbers) and ``capacity``.

    A town takes its most frequent spelling. What a reading lacks comes from the
    last earlier reading of its station that has it, else from the first later one;
    it is null if there is none. ``mended`` tells whether anything came from another
    reading or the town is written otherwise."""
    lat, lng, stands = (F.col(f"_{name}") for name in ("lat", "lng", "bike_stands"))
    placed = lat.isNotNull() & lng.isNotNull() & ((lat != 0) | (lng != 0))
    rows = (distinct_wide_readings(readings, *readings.columns)
            .join(F.broadcast(_town_names(readings)), "commune", "left")
            .withColumns({f"_{name}": decimal_value(name) for name in ("lat", "lng", "bike_stands")})
            .withColumn("position", F.when(placed, F.struct(lat.alias("lat"), lng.alias("lng"))))
            .withColumn("capacity", F.when(stands >= 0, stands))
            .drop("_lat", "_lng", "_bike_stands"))
    in_time = Window.partitionBy("number").orderBy("fetched_at", "reading_id")
    until_now = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_times = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def known(name: str) -> Column:
        # Without an earlier value, the first of all is the first later one.
        return F.coalesce(F.last(name, ignorenulls=True).over(until_now), F.first(name, ignorenulls=True).over(all_times))

    values = ("town", "position", "capacity")
    filled = rows.select("*", *(known(name).alias(f"known_{name}") for name in values))
    taken = [F.col(name).isNull() & F.col(f"known_{name}").isNotNull() for name in values]
    mended = taken[0] | taken[1] | taken[2] | ~F.col("known_town").eqNullSafe(F.col("commune"))
    return filled.select(*readings.columns, *(F.col(f"known_{name}").alias(name) for name in values), mended.alias("mended"))
