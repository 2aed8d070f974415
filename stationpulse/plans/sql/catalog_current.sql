WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY valid_from DESC, version_id DESC) AS rn
    FROM station_catalog WHERE valid_to IS NULL
  ) WHERE rn = 1
)
SELECT version_id, number, name, commune, lat, lng, bike_stands, valid_from FROM cur
