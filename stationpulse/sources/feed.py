"""Archived feed files: one row per fetched file, holding the raw bytes of one
JSON object ``{"fields": [...], "values": [...]}`` that lists the whole
network at fetch time."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

# Station fields a feed record can carry, all read as text: JSON strings as
# they are, JSON numbers as their text, JSON null or a missing key as null.
RECORD_FIELDS = ["number", "name", "address", "address2", "commune", "lat", "lng",
                 "bike_stands", "status", "available_bikes", "available_bike_stands",
                 "availability", "last_update", "zone"]

STATION_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# The explicit schema of a feed document.
FEED_SCHEMA = T.StructType([
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(STATION_RECORD_SCHEMA)),
])


SNAPSHOT_FILE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("body", T.BinaryType()),
])


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived files that name the stored snapshot they belong to."""
    return spark.read.schema(SNAPSHOT_FILE_SCHEMA).parquet(path)


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_DOCUMENT_SCHEMA).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of newly arriving files. A path that
    names a single file is streamed through its folder with a file-name
    filter, since stream sources watch folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return (reader.option("pathGlobFilter", os.path.basename(path.rstrip("/")))
                .parquet(os.path.dirname(path.rstrip("/"))))
    return reader.parquet(path)


# Archive file names: <root>/YYYY-MM-DD/feed-HHMMSS.json, the fetch time in UTC.
ARCHIVE_FILE = r"([0-9]{4})-([0-9]{2})-([0-9]{2})/feed-([0-9]{2})([0-9]{2})([0-9]{2})\.json$"

# Exported snapshots carry the fetch time in a folder's name instead.
EXPORT_FOLDER = r"/fetched_micros=([0-9]+)/"

_BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _archive_documents(files: DataFrame, root: str) -> DataFrame:
    """Archive files as feed documents: ``source_path`` relative to the
    archive's parent folder, ``fetched_at`` from the name of the file or of an
    exported snapshot's folder (the file's modification time when neither
    carries it), ``doc_id`` a 64-bit
    hash of the source path, and the bytes as they are."""
    base = os.path.basename(root.rstrip("/"))
    source = F.regexp_extract(F.col("path"), f"/({re.escape(base)}/.*)$", 1)
    part = [F.regexp_extract(F.col("path"), ARCHIVE_FILE, i).cast("int") for i in range(1, 7)]
    named = F.try_make_timestamp(*part, F.lit("UTC"))
    exported = F.timestamp_micros(F.regexp_extract(F.col("path"), EXPORT_FOLDER, 1).try_cast("bigint"))
    return files.select(
        F.xxhash64(source).alias("doc_id"),
        F.coalesce(exported, named, F.col("modificationTime")).alias("fetched_at"),
        source.alias("source_path"),
        F.col("content").alias("body"))


def read_feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` file below ``root`` as a feed document."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").load(root))
    return _archive_documents(files, root)


def stream_feed_archive(spark: SparkSession, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files arriving below ``root``, as a stream of feed documents."""
    reader = (spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _archive_documents(reader.load(root), root)
