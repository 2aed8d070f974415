WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings)
SELECT snapshot_id, max(fetched_at) AS fetched_at, count(*) AS stations FROM r GROUP BY snapshot_id
UNION ALL
SELECT NULL, NULL, count(*) FROM r
