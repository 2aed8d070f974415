"""Model jobs over station series. The series (one row per station and
snapshot) is checkpointed once, because training, look-ahead labels and
scoring all read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import models as md
from stationpulse.plans.common import readings
from stationpulse.session import shared_dir


def _series(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    df = readings(spark, tables_dir)
    shared_dir(spark)
    return df, md.bike_series(df).checkpoint()


def availability_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes one hour ahead for every hold-out reading (the last 7 days)."""
    df, series = _series(spark, tables_dir)
    return md.availability_forecast(df, series=series)


def empty_risk_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of running empty within the hour for every hold-out reading."""
    df, series = _series(spark, tables_dir)
    return md.empty_risk_classifier(df, series=series)


def station_rebalancing_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour, the risks of running empty or full and the bikes to bring or take away."""
    return md.station_rebalancing_needs(_series(spark, tables_dir)[1])


def station_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each reading's bikes depart from the station's usual count at that hour."""
    return md.station_anomaly_scores(readings(spark, tables_dir))


def station_usage_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped by the shape of their daily availability profile."""
    return md.station_usage_profile_clusters(readings(spark, tables_dir))
