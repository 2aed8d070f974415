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
    CASE WHEN status IS NOT DISTINCT FROM 'CLOSED' THEN 0.0
         WHEN bikes IS NOT NULL AND free IS NOT NULL AND bikes + free <> 0 THEN bikes / (bikes + free)
         ELSE 0.0 END AS ratio
  FROM r
)
, busiest AS (
  SELECT commune FROM station_readings WHERE commune IS NOT NULL
  GROUP BY commune ORDER BY count(*) DESC, commune LIMIT 1
)
SELECT (SELECT commune FROM busiest) AS town, avg(ratio) AS mean_ratio, count(*) AS readings
FROM s WHERE town = (SELECT commune FROM busiest)
