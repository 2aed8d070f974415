"""Shared job plumbing: loading the input tables and resolving default
parameters from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.sources.readings import read_readings, table_path


# Session setting declaring that the readings table holds each reading once
# (as the table written by the streaming ingest does).
DEDUPLICATED_SETTING = "stationpulse.readings.deduplicated"


def readings(spark: SparkSession, tables_dir: str, deduplicated: bool = False) -> DataFrame:
    """The readings table of ``tables_dir``. ``deduplicated``, or the session
    setting ``stationpulse.readings.deduplicated=true``, declares that it holds
    each reading once, so the jobs skip the dedup shuffle (see
    :func:`read_readings`)."""
    declared = deduplicated or spark.conf.get(DEDUPLICATED_SETTING, "false").lower() == "true"
    return read_readings(spark, table_path(tables_dir, "station_readings"), declared)


def busiest_town(readings_df: DataFrame) -> str | None:
    """The town with the most readings (ties to the smaller name): the
    default subject of the one-town jobs. One small aggregate."""
    row = (readings_df.where(F.col("commune").isNotNull())
           .groupBy("commune").count()
           .orderBy(F.col("count").desc(), F.col("commune")).first())
    return row["commune"] if row else None
