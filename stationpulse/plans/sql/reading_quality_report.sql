WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings),
u AS (
  SELECT 'name' AS column_name, name AS value FROM r
  UNION ALL
  SELECT 'address' AS column_name, address AS value FROM r
  UNION ALL
  SELECT 'address2' AS column_name, address2 AS value FROM r
  UNION ALL
  SELECT 'commune' AS column_name, commune AS value FROM r
  UNION ALL
  SELECT 'lat' AS column_name, lat AS value FROM r
  UNION ALL
  SELECT 'lng' AS column_name, lng AS value FROM r
  UNION ALL
  SELECT 'status' AS column_name, status AS value FROM r
  UNION ALL
  SELECT 'available_bikes' AS column_name, available_bikes AS value FROM r
  UNION ALL
  SELECT 'available_bike_stands' AS column_name, available_bike_stands AS value FROM r
  UNION ALL
  SELECT 'bike_stands' AS column_name, bike_stands AS value FROM r
  UNION ALL
  SELECT 'availability' AS column_name, availability AS value FROM r
  UNION ALL
  SELECT 'last_update' AS column_name, last_update AS value FROM r
  UNION ALL
  SELECT 'zone' AS column_name, zone AS value FROM r
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value = 'None') AS none_text, count(*) FILTER (WHERE value = '') AS empty_text,
  count(*) FILTER (WHERE value IS NOT NULL AND value <> regexp_replace(value, '^\s+|\s+$', '', 'g')) AS blank_padded,
  count(DISTINCT value) AS distinct_values
FROM u GROUP BY column_name
