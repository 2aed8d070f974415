"""Per-station time-series jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import level_shifts
from stationpulse.operators import series as se
from stationpulse.plans.common import readings


def empty_station_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode in which a station stayed without bikes: start, last, end and length."""
    return se.empty_station_episodes(readings(spark, tables_dir))


def full_station_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode in which a station had no free stand: start, last, end and length."""
    return se.full_station_episodes(readings(spark, tables_dir))


def station_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a station's reported status, in time order."""
    return se.station_status_changes(readings(spark, tables_dir))


def stale_station_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least three readings of a station repeating the same update time."""
    return se.stale_station_runs(readings(spark, tables_dir))


def station_bike_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes taken and returned per station and UTC day, from consecutive readings."""
    return se.station_bike_flow(readings(spark, tables_dir))


def town_net_flow_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes taken and returned per town and clock hour, and the net inflow."""
    return se.town_net_flow_hourly(readings(spark, tables_dir))


def empty_minutes_per_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted minutes each station spent empty per UTC day."""
    return se.empty_minutes_per_station_day(readings(spark, tables_dir))


def top_empty_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most empty minutes over the whole period."""
    return se.top_empty_stations(se.empty_minutes_per_station_day(readings(spark, tables_dir)), k)


def town_rebalancing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town and hour of day: mean flows, empty share and the bikes to bring."""
    return se.town_rebalancing_profile(readings(spark, tables_dir))


def unmet_demand_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals lost at empty and returns lost at full stations, to decide where stands are needed."""
    return se.unmet_demand_by_station(readings(spark, tables_dir))


def station_level_shifts(spark: SparkSession, tables_dir: str, penalty: float = 0.1) -> DataFrame:
    """Days on which a station's usual availability moved to a new level, such as after works or a closure."""
    return level_shifts.station_level_shifts(readings(spark, tables_dir), penalty)
