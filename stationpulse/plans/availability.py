"""Availability jobs: the per-town report under both rules and its views per
snapshot, day, hour, rank and trailing window."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.operators import availability as av
from stationpulse.plans.common import busiest_town, readings


def availability_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean availability per town in percent, open-only rule, sorted by town."""
    return av.availability_by_town(readings(spark, tables_dir), "open_only")


def availability_by_town_not_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean availability per town in percent where only closed stations score 0."""
    return av.availability_by_town(readings(spark, tables_dir), "not_closed")


def availability_by_town_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent availability per snapshot and town, with the snapshot's fetch time and the readings counted."""
    return av.availability_by_town_per_snapshot(readings(spark, tables_dir))


def availability_by_town_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent availability per UTC day and town, with the readings and distinct snapshots behind it."""
    return av.availability_by_town_daily(readings(spark, tables_dir))


def availability_by_town_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical daily profile: percent availability per town and UTC hour of day, pooled over all days."""
    return av.availability_by_town_hour_of_day(readings(spark, tables_dir))


def availability_by_town_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent availability per town, ISO weekday and UTC hour, separating working days from weekends."""
    return av.availability_by_town_weekday_hour(readings(spark, tables_dir))


def peak_hours_per_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each town, the hour of day with the lowest and the highest percent (ties to the earliest hour)."""
    hourly = av.availability_by_town_hour_of_day(readings(spark, tables_dir))
    return av.peak_hours_per_town(hourly)


def availability_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent availability by (town, day), by town, by day and overall, with
    a level column naming the grouping."""
    return av.availability_cube(readings(spark, tables_dir))


def town_rank_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns ranked by daily percent, best first, ties sharing a rank and the next rank skipping."""
    return av.town_rank_by_day(av.availability_by_town_daily(readings(spark, tables_dir)))


def town_rolling_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-hour percent per town at every snapshot."""
    return av.town_rolling_availability(readings(spark, tables_dir), hours=3)


def town_availability_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each town's percent, against the town's previous day with data."""
    return av.town_availability_change(av.availability_by_town_daily(readings(spark, tables_dir)))


def sum_count_by_town(spark: SparkSession, tables_dir: str,
                      rule: str = "open_only") -> DataFrame:
    """Mergeable partials: sum and count of ratios per UTC day and town, under the given rule."""
    return av.sum_count_by_town(readings(spark, tables_dir), rule)


def merge_partial_means(spark: SparkSession, tables_dir: str, rule: str = "open_only",
                        start=None, end=None) -> DataFrame:
    """Per-town percent merged from daily partials, optionally within an inclusive date range."""
    chosen = readings(spark, tables_dir)
    # The days as bounds of the fetch time, which the scan can use.
    if start is not None:
        chosen = chosen.where(F.col("fetched_at") >= F.lit(_utc_midnight(start)))
    if end is not None:
        chosen = chosen.where(F.col("fetched_at") < F.lit(_utc_midnight(end) + timedelta(days=1)))
    return av.merge_partial_means(av.sum_count_by_town(chosen, rule))


def _utc_midnight(day: date | str) -> datetime:
    return datetime.fromisoformat(str(day)[:10]).replace(tzinfo=timezone.utc)


def operating_stands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and operating stands (bikes plus free stands) per reading;
    capacity is deliberately not used."""
    return av.operating_stands(readings(spark, tables_dir))


def ratio_open_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading ratio under the open-only rule (only status exactly OPEN divides)."""
    return av.ratio_table(readings(spark, tables_dir), "open_only")


def ratio_not_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading ratio under the not-closed rule (only status exactly CLOSED scores 0)."""
    return av.ratio_table(readings(spark, tables_dir), "not_closed")


def ratio_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of stations not closed whose counts are unusable, with the raw values, as an error log."""
    return av.ratio_rejects(readings(spark, tables_dir))


def town_mean(spark: SparkSession, tables_dir: str, town: str | None = None) -> DataFrame:
    """Not-closed mean ratio of one town (default: the busiest town)."""
    df = readings(spark, tables_dir)
    return av.town_mean(df, town if town is not None else busiest_town(df))


def town_ratio_union(spark: SparkSession, tables_dir: str,
                     towns: list[str | None] | None = None) -> DataFrame:
    """Per-town ratio tables of a list of towns, concatenated with repeats
    kept (default: every town with readings, each once)."""
    df = readings(spark, tables_dir)
    if towns is None:
        return av.scored_readings(df, "open_only").where("town IS NOT NULL").select("reading_id", "town", "ratio")
    return av.town_ratio_union(df, av.towns_frame(spark, towns))


def availability_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of ratios per town, from mergeable sketches."""
    return av.availability_quantiles_approx(readings(spark, tables_dir))
