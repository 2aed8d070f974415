WITH busiest AS (
  SELECT commune FROM station_readings WHERE commune IS NOT NULL
  GROUP BY commune ORDER BY count(*) DESC, commune LIMIT 1
)
SELECT reading_id, commune AS town, status,
  CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS available_bikes,
  CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS available_bike_stands
FROM (SELECT DISTINCT ON (reading_id) * FROM station_readings)
WHERE commune = (SELECT commune FROM busiest)
