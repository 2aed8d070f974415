"""Station readings: one row per station record of each feed snapshot.

Every station field keeps the feed's text. The same delivery can be stored
twice (identical rows sharing ``reading_id``); a station can also appear twice
in one snapshot under different ``reading_id``s, and those count separately.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("number", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("address2", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("available_bikes", T.StringType()),
    T.StructField("available_bike_stands", T.StringType()),
    T.StructField("bike_stands", T.StringType()),
    T.StructField("availability", T.StringType()),
    T.StructField("last_update", T.StringType()),
    T.StructField("zone", T.StringType()),
])

# The station fields the feed declares, in table order.
STATION_FIELDS = ["number", "name", "address", "address2", "commune", "lat", "lng",
                  "status", "available_bikes", "available_bike_stands", "bike_stands",
                  "availability", "last_update", "zone"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Column metadata marking ``reading_id`` as already unique in a DataFrame.
UNIQUE_KEY = "stationpulse.unique"


def read_readings(spark: SparkSession, path: str, deduplicated: bool = False) -> DataFrame:
    """Scan stored readings with the explicit schema (no inference).

    ``deduplicated=True`` declares that the store holds each reading once,
    as the table written by the streaming ingest does; jobs then skip the
    dedup shuffle. The declaration travels as metadata on ``reading_id``."""
    df = spark.read.schema(READINGS_SCHEMA).parquet(path)
    return mark_unique(df) if deduplicated else df


def mark_unique(df: DataFrame) -> DataFrame:
    """Declares ``reading_id`` unique in ``df`` (each reading appears once)."""
    return df.withColumn("reading_id", F.col("reading_id").alias("reading_id",
                                                                 metadata={UNIQUE_KEY: True}))


def is_unique(df: DataFrame) -> bool:
    return bool(df.schema["reading_id"].metadata.get(UNIQUE_KEY, False))


def distinct_readings(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per ``reading_id``, keeping only the listed columns.

    Copies of one delivery are identical rows (the store promises that rows
    sharing ``reading_id`` are copies), so a ``distinct`` over the projected
    columns leaves exactly one row per reading. It runs as a hash aggregate
    with the keys only, combined on the map side, and projecting first keeps
    the shuffle narrow: only the columns a job needs cross the network.
    """
    cols = [c for c in columns if not (isinstance(c, str) and c == "reading_id")]
    projected = readings.select("reading_id", *cols)
    return projected if is_unique(readings) else projected.distinct()


# Bits of the filter that finds repeated readings.
FILTER_BITS = 1 << 26


def split_repeated(readings: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The readings whose ``reading_id`` occurs once, and all others. Only these
    can be copies, so the first need no comparison and stay where they are.
    Ids of ``stored`` count too.

    Only ids are shuffled. Those that repeat set bits of a filter, which each task
    gets; it cannot outgrow its size. A reading that shares a bit with them by
    chance comes with the others."""
    ids = readings.select("reading_id")
    ids = ids if stored is None else ids.unionByName(stored.select("reading_id"))
    place = F.pmod(F.xxhash64("reading_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    repeated = ids.groupBy("reading_id").count().where("count > 1")
    bits = F.broadcast(repeated.groupBy(word.alias("_word"))
                       .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))
    found = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return readings.join(bits, found, "left_anti"), readings.join(bits, found, "left_semi")


def distinct_wide_readings(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """The rows of :func:`distinct_readings`, for jobs that keep most columns:
    it reads the readings three times, but shuffles only ids and copies."""
    if is_unique(readings):
        return distinct_readings(readings, *columns)
    once, others = split_repeated(readings)
    cols = ["reading_id", *(c for c in columns if not (isinstance(c, str) and c == "reading_id"))]
    return once.select(*cols).unionByName(distinct_readings(others, *columns))


def station_series(readings: DataFrame, *columns: str) -> DataFrame:
    """Each station's series: one reading per (number, snapshot_id), the one
    with the greatest ``reading_id``.

    All rows of a snapshot share ``fetched_at``, so in order of time a
    snapshot's last row is followed by another snapshot. The windows over the
    series that follow need the same shuffle and sort, so Spark does both once.
    ``columns`` must hold ``fetched_at``.
    """
    keep = [c for c in columns if c not in ("number", "snapshot_id", "reading_id")]
    in_time = Window.partitionBy("number").orderBy("fetched_at", "snapshot_id", "reading_id")
    return (readings.select("number", "snapshot_id", "reading_id", *keep)
            .withColumn("_next", F.lead("snapshot_id").over(in_time))
            .where(F.col("_next").isNull() | (F.col("_next") != F.col("snapshot_id")))
            .drop("_next"))
