"""End-to-end jobs. Each takes a Spark session and the folder that holds the
input tables (``station_readings.parquet``, ``feed_documents.parquet``,
``station_catalog.parquet``) and returns a lazy DataFrame, or writes its
tables and returns what it wrote."""
