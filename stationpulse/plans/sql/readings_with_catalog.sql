WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, number, fetched_at FROM station_readings),
m AS (
  SELECT r.reading_id, r.number, r.fetched_at, c.version_id, c.name AS catalog_name,
    c.commune AS catalog_commune, c.bike_stands AS capacity,
    row_number() OVER (PARTITION BY r.reading_id ORDER BY c.valid_from DESC NULLS LAST, c.version_id DESC NULLS LAST) AS rn
  FROM r LEFT JOIN station_catalog c
    ON c.number = r.number AND c.valid_from <= r.fetched_at AND (c.valid_to IS NULL OR c.valid_to > r.fetched_at)
)
SELECT reading_id, number, fetched_at, version_id, catalog_name, catalog_commune, capacity FROM m WHERE rn = 1
