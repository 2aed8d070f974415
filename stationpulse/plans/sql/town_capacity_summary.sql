WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY valid_from DESC, version_id DESC) AS rn
    FROM station_catalog WHERE valid_to IS NULL
  ) WHERE rn = 1
)
SELECT commune, count(*) AS stations, CAST(coalesce(sum(bike_stands), 0) AS BIGINT) AS stands,
  count(*) FILTER (WHERE bike_stands IS NULL) AS unknown_capacity,
  CASE WHEN count(bike_stands) <> 0 THEN coalesce(sum(bike_stands), 0) / count(bike_stands) END AS mean_stands
FROM cur GROUP BY commune
