WITH r AS (
  SELECT DISTINCT ON (reading_id) reading_id, number,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free,
    CASE WHEN regexp_full_match(bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS capacity
  FROM station_readings
)
SELECT reading_id, number, bikes, free, capacity,
  CASE WHEN bikes < 0 OR free < 0 THEN 'negative_count' ELSE 'over_capacity' END AS issue
FROM r
WHERE bikes < 0 OR free < 0 OR (bikes + free > capacity)
