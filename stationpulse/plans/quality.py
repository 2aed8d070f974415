"""Data-quality jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions.times import utc_date
from stationpulse.operators import quality as q
from stationpulse.operators.repair import repaired_readings
from stationpulse.plans.common import readings
from stationpulse.session import job_dir, unsorted_partitions
from stationpulse.versions import new_version_dir

#: Parts into which the readings of a day are dealt for validation.
DAY_SLICES = 16


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw text column: rows, nulls, 'None', empty, padded and distinct values."""
    return q.reading_quality_report(readings(spark, tables_dir))


def validated_by_day(readings_df: DataFrame) -> DataFrame:
    """Distinct readings with their quarantine reason, outcome and fetch day. Copies
    of a reading share day and slice, so one shuffle both finds them and brings the
    rows of a day together, which are then written as few files."""
    dealt = (readings_df.withColumn("day", utc_date("fetched_at"))
             .withColumn("slice", F.pmod(F.hash("reading_id"), F.lit(DAY_SLICES))).repartition("day", "slice"))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    return q.validated_readings(dealt).drop("slice").withColumn("outcome", outcome)


def reading_quarantine(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Validates every distinct reading and writes them once, as a new version
    below ``output_dir``, partitioned by outcome ('clean' or 'quarantine') and
    fetch day: the clean partition is the validated table, the quarantine
    partition keeps all columns and the reason. Returns the quarantined
    readings read back from storage."""
    target = new_version_dir(output_dir or os.path.join(job_dir(spark, "reading_quarantine"), "readings"))
    validated = validated_by_day(readings(spark, tables_dir))
    with unsorted_partitions(spark):
        validated.write.mode("errorifexists").partitionBy("outcome", "day").parquet(target)
    stored = spark.read.schema(validated.schema).parquet(target)
    return (stored.where(F.col("outcome") == "quarantine")
            .select("reading_id", "number", "reason"))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Readings per quarantine reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("readings"))


def reading_quarantine_counts(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Runs the validation and reports the quarantined readings per reason,
    from the stored quarantine partition."""
    return quarantine_counts(reading_quarantine(spark, tables_dir, output_dir))


def reading_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mends the town, position and capacity of readings that lack them, and
    writes every reading with all its columns and the mended values as a new
    version below ``output_dir``. Returns the mended values read back."""
    target = new_version_dir(output_dir or os.path.join(job_dir(spark, "reading_repair"), "readings"))
    repaired = repaired_readings(readings(spark, tables_dir))
    repaired.write.mode("errorifexists").parquet(target)
    return (spark.read.schema(repaired.schema).parquet(target)
            .select("reading_id", "number", "town", "position.lat", "position.lng", "capacity", "mended"))


def capacity_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a negative count, or more bikes and free stands than the station's capacity."""
    return q.capacity_mismatch(readings(spark, tables_dir))


def commune_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Town spellings that differ only by case or surrounding white space, with their readings."""
    return q.commune_name_variants(readings(spark, tables_dir))


def station_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose name, address, town or position take several values over their readings."""
    return q.station_attribute_conflicts(readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str, threshold: float = 3600.0) -> DataFrame:
    """Readings stored more than ``threshold`` seconds after their snapshot was fetched."""
    return q.late_readings(readings(spark, tables_dir), threshold)


def delivery_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: readings, exact median and 99th percentile delivery delay,
    the greatest delay and readings stored over an hour late."""
    return q.delivery_latency_stats(readings(spark, tables_dir))


def update_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how old its own update time is when the feed is fetched (mean, max, stale count)."""
    return q.update_lag_stats(readings(spark, tables_dir))


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, stations reported, known stations missed and stations listed twice."""
    return q.snapshot_completeness(readings(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str, threshold_minutes: float = 90.0) -> DataFrame:
    """Consecutive fetch times further apart than ``threshold_minutes``."""
    return q.snapshot_gaps(readings(spark, tables_dir), threshold_minutes)


def network_totals_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, open stations and the bikes and free stands they report."""
    return q.network_totals_per_snapshot(readings(spark, tables_dir))


def out_of_service_stands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, stands out of service (capacity minus bikes minus free stands) over open readings."""
    return q.out_of_service_stands(readings(spark, tables_dir))


def station_closed_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the share of readings reported closed, and readings with another status."""
    return q.station_closed_share(readings(spark, tables_dir))


def station_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: readings, open readings, mean ratio, bike range and empty readings."""
    return q.station_daily_stats(readings(spark, tables_dir))


def approx_distinct_stations_per_town_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per UTC day and town, from HyperLogLog sketches."""
    return q.approx_distinct_stations_per_town_day(readings(spark, tables_dir))


def station_reporting_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the share of the feed's snapshots listing it and its longest run of misses."""
    return q.station_reporting_coverage(readings(spark, tables_dir))
