WITH a AS (SELECT max(valid_from) AS at FROM station_catalog),
v AS (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY valid_from DESC, version_id DESC) AS rn
  FROM station_catalog, a
  WHERE valid_from <= a.at AND (valid_to IS NULL OR a.at < valid_to)
)
SELECT version_id, number, name, commune, lat, lng, bike_stands, valid_from FROM v WHERE rn = 1
