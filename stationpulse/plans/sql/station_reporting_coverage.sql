WITH snaps AS (SELECT DISTINCT snapshot_id, fetched_at FROM station_readings),
n AS (SELECT snapshot_id, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS seq FROM snaps),
seen AS (SELECT DISTINCT number, snapshot_id FROM station_readings),
g AS (
  SELECT number, seq - lag(seq) OVER (PARTITION BY number ORDER BY seq) - 1 AS gap
  FROM seen JOIN n USING (snapshot_id)
)
SELECT number, (SELECT count(*) FROM snaps) AS snapshots, count(*) AS reported,
  count(*) / (SELECT count(*) FROM snaps) AS coverage, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_miss
FROM g GROUP BY number
