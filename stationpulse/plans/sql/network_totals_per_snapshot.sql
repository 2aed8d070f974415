WITH r AS (
  SELECT DISTINCT ON (reading_id) snapshot_id, fetched_at, status,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM station_readings
)
SELECT snapshot_id, max(fetched_at) AS fetched_at, count(*) AS stations,
  count(*) FILTER (WHERE status = 'OPEN') AS open_stations,
  coalesce(sum(bikes) FILTER (WHERE status = 'OPEN'), 0.0) AS bikes,
  coalesce(sum(free) FILTER (WHERE status = 'OPEN'), 0.0) AS free,
  count(*) FILTER (WHERE status = 'OPEN' AND (bikes IS NULL OR free IS NULL)) AS unusable
FROM r GROUP BY snapshot_id
