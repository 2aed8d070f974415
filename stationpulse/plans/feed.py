"""Jobs over the archived feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import feed as fd
from stationpulse.session import job_dir
from stationpulse.sources.feed import RECORD_FIELDS, read_feed_documents
from stationpulse.sources.readings import table_path
from stationpulse.streaming.feed_ingest import (
    ingested_stations,
    quarantined_documents,
    run_feed_ingest,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived feed documents of ``tables_dir``."""
    return read_feed_documents(spark, table_path(tables_dir, "feed_documents"))


def feed_ingest(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Ingests every new feed file (valid ones flattened into a table
    partitioned by fetch date, invalid ones quarantined) and returns the
    stored station rows."""
    root = output_root or job_dir(spark, "feed_ingest")
    paths = run_feed_ingest(spark, table_path(tables_dir, "feed_documents"), root)
    return ingested_stations(spark, paths).select("doc_id", "fetched_at", "position", *RECORD_FIELDS)


def feed_quarantine(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Runs the ingest and returns the rejected files with their reason; their
    bytes are kept unchanged in the quarantine table."""
    root = output_root or job_dir(spark, "feed_ingest")
    paths = run_feed_ingest(spark, table_path(tables_dir, "feed_documents"), root)
    return quarantined_documents(spark, paths).select("doc_id", "source_path", "reason")


def feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared field names of each valid feed file, in order."""
    return fd.feed_fields(fd.valid_documents(documents(spark, tables_dir)))


def stations_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each station key's values share across valid feed files, and whether it can be null."""
    return fd.infer_station_schema(fd.valid_documents(documents(spark, tables_dir)))


def feed_availability_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent availability per valid feed file and town."""
    stations = fd.flatten_documents(fd.valid_documents(documents(spark, tables_dir)))
    return fd.feed_availability_by_town(stations)


def document_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each file, the first file with the same bytes, and whether it is a repeat."""
    return fd.document_dedup(documents(spark, tables_dir))


def document_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid feed file, declared fields against the keys its records really hold."""
    return fd.document_field_drift(fd.valid_documents(documents(spark, tables_dir)))


def feed_field_factors(spark: SparkSession, tables_dir: str, field: str = "zone") -> DataFrame:
    """Distinct values of one declared feed key over the raw records
    (default: the optional 'zone' key)."""
    return fd.feed_field_factors(fd.valid_documents(documents(spark, tables_dir)), field)
