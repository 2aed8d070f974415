"""The station register: one row per version of a station's description; a
version is current while ``valid_to`` is null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("address2", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)
