WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings),
k AS (SELECT count(DISTINCT number) AS known FROM station_readings)
SELECT snapshot_id, max(fetched_at) AS fetched_at, count(*) AS readings,
  count(DISTINCT number) AS reported, (SELECT known FROM k) - count(DISTINCT number) AS missing,
  count(*) - count(DISTINCT number) AS repeated
FROM r GROUP BY snapshot_id
