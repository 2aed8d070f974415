WITH r AS (
  SELECT DISTINCT ON (reading_id) number, fetched_at, status,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM station_readings
)
SELECT number, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE status = 'OPEN') AS open_readings,
  avg(CASE WHEN status = 'OPEN' AND bikes IS NOT NULL AND free IS NOT NULL AND bikes + free > 0
           THEN bikes / (bikes + free) ELSE 0.0 END) AS mean_ratio,
  min(bikes) AS min_bikes, max(bikes) AS max_bikes,
  count(*) FILTER (WHERE status = 'OPEN' AND bikes = 0) AS empty_readings
FROM r GROUP BY ALL
