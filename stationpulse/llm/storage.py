"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from stationpulse.session import job_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Writes a table below the shared folder and returns it read back, so
    that a lost executor costs no recomputation of what lies before."""
    spark = table.sparkSession
    folder = job_dir(spark, name)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def stored_by(table: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """As :func:`stored`, with the rows of each ``key`` in one of ``buckets``, so
    that grouping by ``key`` moves no row. Spark knows buckets only of tables in its
    catalog, so the table is entered there under a name of its own."""
    folder = job_dir(table.sparkSession, name)
    entry = f"{name}_{os.path.basename(folder)}"
    table.write.bucketBy(buckets, key).option("path", folder).saveAsTable(entry)
    return table.sparkSession.table(entry)
