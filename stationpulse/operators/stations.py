"""Exploring the station table: counts, distinct values, one town's rows and
the typed ``stations`` view for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions.numbers import decimal_value
from stationpulse.sources.readings import STATION_FIELDS, distinct_readings, distinct_wide_readings

STATIONS_VIEW = "stations"


def station_count(readings: DataFrame) -> DataFrame:
    """Readings per snapshot plus a total row (``snapshot_id`` null).

    Readings are reduced to one row per snapshot first; the rollup that adds
    the total then runs over that small table."""
    per_snapshot = (distinct_readings(readings, "snapshot_id", "fetched_at")
                    .groupBy("snapshot_id")
                    .agg(F.max("fetched_at").alias("fetched_at"),
                         F.count(F.lit(1)).alias("stations")))
    return (per_snapshot.rollup("snapshot_id")
            .agg(F.when(F.grouping("snapshot_id") == 0, F.max("fetched_at")).alias("fetched_at"),
                 F.sum("stations").cast("bigint").alias("stations"))
            .select("snapshot_id", "fetched_at", "stations"))


def stations_repartition(readings: DataFrame, partitions: int = 2) -> DataFrame:
    """Spreads the distinct readings over ``partitions`` partitions by a hash
    of ``reading_id`` and reports the rows of every non-empty partition.
    Results of the other jobs do not depend on this layout; it exists to
    size and inspect the spread before an expensive job."""
    spread = distinct_readings(readings).repartition(partitions, "reading_id")
    return (spread.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("readings")))


def field_factors(readings: DataFrame, field: str) -> DataFrame:
    """Distinct values of one declared feed field, null included. An
    undeclared name gives an empty result rather than an error, and stays
    lazy."""
    if field not in STATION_FIELDS:
        return readings.select(F.lit(None).cast("string").alias("value")).where(F.lit(False))
    return readings.select(F.col(field).cast("string").alias("value")).distinct()


def distinct_towns(readings: DataFrame) -> DataFrame:
    """Towns with at least one reading, compared exactly; no order."""
    return (readings.select(F.col("commune").alias("town"))
            .where(F.col("town").isNotNull()).distinct())


def filter_town(readings: DataFrame, town: str | None) -> DataFrame:
    """Whole readings of one town, matched exactly; the town is a bound
    literal, so quotes and SQL characters are matched as text. The equality
    reaches the Parquet scan as a pushed filter."""
    if town is None:
        return readings.where(F.lit(False)).select(
            "reading_id", "number", "commune", "status", "available_bikes",
            "available_bike_stands")
    return (readings.where(F.col("commune") == F.lit(town))
            .select("reading_id", "number", "commune", "status",
                    "available_bikes", "available_bike_stands"))


def stations_typed(readings: DataFrame) -> DataFrame:
    """The typed station table: one row per reading, ``town`` renamed from
    ``commune``, counts and coordinates as doubles (null when unusable)."""
    return distinct_wide_readings(
        readings,
        "status",
        F.col("commune").alias("town"),
        "name", "availability",
        decimal_value("available_bike_stands").alias("available_bike_stands"),
        decimal_value("available_bikes").alias("available_bikes"),
        "address",
        decimal_value("lat").alias("lat"),
        decimal_value("lng").alias("lng"),
        "address2")


def register_stations_view(readings: DataFrame) -> DataFrame:
    """Builds the typed table and exposes it to SQL as ``stations``."""
    typed = stations_typed(readings)
    typed.createOrReplaceTempView(STATIONS_VIEW)
    return typed


# One town's stations from the SQL view; the town is a named parameter.
TOWN_STATIONS_QUERY = (
    "SELECT reading_id, town, status, available_bikes, available_bike_stands "
    "FROM stations WHERE town = :town")


def town_stations_sql(spark: SparkSession, readings: DataFrame, town: str) -> DataFrame:
    """The per-town SQL query with the town bound as a parameter, never
    pasted into the query text."""
    register_stations_view(readings)
    return spark.sql(TOWN_STATIONS_QUERY, args={"town": town})
