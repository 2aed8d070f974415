"""Incremental ingestion of archived feed files.

The document table is read as a stream of newly arrived files. Valid
documents are flattened into station rows and appended to a table
partitioned by fetch date; rejected documents go, bytes unchanged, to a
quarantine table. Both outputs are file sinks with their own checkpoint, so
a rerun or a restart after a stop takes only files not yet processed, and a
file is never written twice (the sink's commit log decides what readers see).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions.times import utc_date
from stationpulse.operators.feed import classify_documents, flatten_documents
from stationpulse.sources.feed import RECORD_FIELDS, FEED_DOCUMENT_SCHEMA, stream_feed_archive, stream_table

STATIONS_SCHEMA = ", ".join(["doc_id long", "fetched_at timestamp", "position int",
                             *(f"{field} string" for field in RECORD_FIELDS), "fetch_date date"])
QUARANTINE_SCHEMA = "doc_id long, fetched_at timestamp, source_path string, reason string, body binary"


@dataclass(frozen=True)
class FeedIngestPaths:
    root: str

    @property
    def stations(self) -> str:
        return os.path.join(self.root, "stations")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def run_feed_ingest(spark: SparkSession, documents_path: str, output_root: str,
                    max_files_per_trigger: int | None = None,
                    source: str = "table") -> FeedIngestPaths:
    """Processes every document not yet ingested, then stops. ``source`` is
    'table' for a Parquet table of documents (one row per file) or 'archive'
    for a folder of raw ``YYYY-MM-DD/feed-HHMMSS.json`` files."""
    paths = FeedIngestPaths(output_root)
    if source == "archive":
        docs = stream_feed_archive(spark, documents_path, max_files_per_trigger)
    elif source == "table":
        docs = stream_table(spark, documents_path, FEED_DOCUMENT_SCHEMA, max_files_per_trigger)
    else:
        raise ValueError(f"unknown source {source!r}; expected 'table' or 'archive'")
    classified = classify_documents(docs)
    stations = (flatten_documents(classified.where(F.col("reason").isNull()))
                .withColumn("fetch_date", utc_date("fetched_at")))
    rejected = (classified.where(F.col("reason").isNotNull())
                .select("doc_id", "fetched_at", "source_path", "reason", "body"))
    queries = [
        stations.writeStream.format("parquet").partitionBy("fetch_date")
        .option("path", paths.stations).option("checkpointLocation", paths.checkpoint("stations"))
        .trigger(availableNow=True).start(),
        rejected.writeStream.format("parquet")
        .option("path", paths.quarantine).option("checkpointLocation", paths.checkpoint("quarantine"))
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    return paths


def ingested_stations(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    """The committed station rows (readers follow the sink's commit log)."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(paths.stations)


def quarantined_documents(spark: SparkSession, paths: FeedIngestPaths) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)
