"""Station register jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.operators import catalog as ca
from stationpulse.plans.common import readings
from stationpulse.session import job_dir
from stationpulse.sources.catalog import CATALOG_SCHEMA, read_catalog
from stationpulse.sources.readings import table_path
from stationpulse.versions import latest_version_dir, new_version_dir


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station register of ``tables_dir``."""
    return read_catalog(spark, table_path(tables_dir, "station_catalog"))


def catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every station in the register."""
    return ca.catalog_current(catalog(spark, tables_dir))


def catalog_as_of(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The register at ``at`` (default: its latest version start, i.e. the
    register as its last recorded change left it)."""
    cat = catalog(spark, tables_dir)
    when = (F.lit(at).cast("timestamp") if at is not None
            else cat.select(F.max("valid_from")).scalar())
    return ca.catalog_as_of(cat, when)


def catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields where a station's current register entry and its latest reading disagree."""
    return ca.catalog_drift(readings(spark, tables_dir), catalog(spark, tables_dir))


def stations_missing_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in the feed without a current register version, with first and last sighting."""
    return ca.stations_missing_from_catalog(readings(spark, tables_dir), catalog(spark, tables_dir))


def catalog_stations_not_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current register stations that never appear in the feed."""
    return ca.catalog_stations_not_reporting(readings(spark, tables_dir), catalog(spark, tables_dir))


def readings_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the register version valid when its snapshot was fetched."""
    return ca.readings_with_catalog(readings(spark, tables_dir), catalog(spark, tables_dir))


def town_capacity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and stands per town according to the current register."""
    return ca.town_capacity_summary(catalog(spark, tables_dir))


def publish_register(register: DataFrame, root: str) -> str:
    """Writes a complete register as a new version folder below ``root``.
    Readers take the newest committed version, so they see the old register
    or the new one, never a half-written one."""
    path = new_version_dir(root)
    register.write.mode("errorifexists").parquet(path)
    return path


def latest_register_path(spark: SparkSession, root: str) -> str | None:
    """The newest committed register version below ``root``, if any."""
    return latest_version_dir(spark, root)


def merge_into_register(spark: SparkSession, readings_df: DataFrame, root: str,
                        initial: DataFrame | None = None) -> str:
    """One merge run: reads the latest committed register below ``root`` (or
    ``initial`` when there is none yet), merges the readings into it and
    publishes the result as the next version."""
    current_path = latest_register_path(spark, root)
    if current_path is not None:
        register = spark.read.schema(CATALOG_SCHEMA).parquet(current_path)
    elif initial is not None:
        register = initial
    else:
        register = spark.createDataFrame([], CATALOG_SCHEMA)
    return publish_register(ca.scd2_merge(register, readings_df), root)


def catalog_scd2_merge(spark: SparkSession, tables_dir: str, register_root: str | None = None) -> DataFrame:
    """Merges the feed's latest station descriptions into the register,
    starting from the stored register, and returns the new register as
    written."""
    root = register_root or os.path.join(job_dir(spark, "catalog_scd2_merge"), "register")
    path = merge_into_register(spark, readings(spark, tables_dir), root,
                               initial=catalog(spark, tables_dir))
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)
