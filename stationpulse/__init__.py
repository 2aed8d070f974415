"""stationpulse: bike-share station analytics on Spark.

The library reads station readings (one row per station record of each feed
snapshot), the archived raw feed files and the station register, and computes
availability reports, data-quality checks, per-station time series, register
joins, spatial summaries and streaming state with the DataFrame API.

Layout:

- ``functions``: column expressions (number parsing, availability ratio rules,
  display labels, time helpers).
- ``sources``: readers for the three input tables and for raw feed files.
- ``operators``: DataFrame -> DataFrame building blocks grouped by theme.
- ``plans``: end-to-end jobs, one per named query, taking a Spark session and
  the folder that holds the input tables.
- ``streaming``: Structured Streaming jobs over arriving readings and feed
  files.
- ``session``: a local session for tests, the shared work folder taken from
  ``spark.checkpoint.dir``, and shuffle sizing from the input size.
- ``versions``: outputs written as new version folders, read back newest
  first.
- ``cli``: ``python -m stationpulse <job> <tables_dir>`` or ``spark-submit``.
"""

__version__ = "0.1.0"
