WITH r AS (
  SELECT DISTINCT ON (reading_id) *,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM station_readings
),
s AS (
  SELECT *, commune AS town,
    CASE WHEN status = 'OPEN' AND bikes IS NOT NULL AND free IS NOT NULL AND bikes + free > 0
         THEN bikes / (bikes + free) ELSE 0.0 END AS ratio
  FROM r
)
SELECT town, 100.0 * avg(ratio) AS percent
FROM s WHERE town IS NOT NULL GROUP BY town ORDER BY town
