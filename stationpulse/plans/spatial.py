"""Spatial jobs. The station positions are checkpointed before the jobs
that read them several times, so the readings are scanned once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import outlines, similarity
from stationpulse.operators import spatial as sp
from stationpulse.plans.common import readings
from stationpulse.session import shared_dir


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station positions, checkpointed (station-sized) for reuse."""
    shared_dir(spark)
    return sp.station_positions(readings(spark, tables_dir), materialize=True).checkpoint()


def station_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position, town and reading count per station."""
    return sp.station_positions(readings(spark, tables_dir), materialize=True)


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each station's ``k`` nearest other stations by great-circle distance."""
    return sp.nearest_stations(_positions(spark, tables_dir), k)


def empty_station_alternatives(spark: SparkSession, tables_dir: str, radius_km: float = 0.5) -> DataFrame:
    """How often a station within walking distance of an empty one had a bike, and how far it was."""
    return sp.empty_station_alternatives(readings(spark, tables_dir), _positions(spark, tables_dir), radius_km)


def station_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, the five of its town whose availability moves most alike."""
    return similarity.station_similarity(readings(spark, tables_dir), _positions(spark, tables_dir))


def station_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and mean availability per cell of one hundredth of a degree."""
    return sp.station_grid_density(readings(spark, tables_dir), _positions(spark, tables_dir))


def town_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre of each town's stations and the greatest distance from it."""
    return sp.town_centroids(_positions(spark, tables_dir))


def town_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each town's service area for maps: the corners of the outline around its stations."""
    return outlines.town_outlines(_positions(spark, tables_dir))


def station_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """k-means clusters of station positions with their final centres."""
    return sp.station_clusters(_positions(spark, tables_dir), k)
