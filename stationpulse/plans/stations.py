"""Exploration jobs over the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import stations as st
from stationpulse.plans.common import busiest_town, readings


def station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per snapshot, plus a total row with a null snapshot id."""
    return st.station_count(readings(spark, tables_dir))


def stations_repartition(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Rows per partition after spreading the distinct readings over hash partitions of reading_id."""
    return st.stations_repartition(readings(spark, tables_dir), partitions)


def field_factors(spark: SparkSession, tables_dir: str, field: str = "commune") -> DataFrame:
    """Distinct values of one declared station field (null included); empty for an undeclared name."""
    return st.field_factors(readings(spark, tables_dir), field)


def distinct_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns with at least one reading, compared exactly."""
    return st.distinct_towns(readings(spark, tables_dir))


def filter_town(spark: SparkSession, tables_dir: str, town: str | None = None) -> DataFrame:
    """One town's whole readings (default: the busiest town)."""
    df = readings(spark, tables_dir)
    return st.filter_town(df, town if town is not None else busiest_town(df))


def stations_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table, also registered as the SQL view ``stations``."""
    return st.register_stations_view(readings(spark, tables_dir))


def town_stations_sql(spark: SparkSession, tables_dir: str, town: str | None = None) -> DataFrame:
    """One town's stations from the SQL view, the town bound as a parameter (default: the busiest town)."""
    df = readings(spark, tables_dir)
    return st.town_stations_sql(spark, df, town if town is not None else busiest_town(df))
