WITH r AS (
  SELECT DISTINCT ON (reading_id) number, status,
    CASE WHEN regexp_full_match(bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS cap,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM station_readings
),
o AS (SELECT number, cap - bikes - free AS oos FROM r
      WHERE status = 'OPEN' AND cap IS NOT NULL AND bikes IS NOT NULL AND free IS NOT NULL)
SELECT number, count(*) AS readings, avg(oos) AS mean_oos, max(oos) AS max_oos,
  count(*) FILTER (WHERE oos > 0) AS readings_with_oos
FROM o GROUP BY number
