WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings),
usable AS (
  SELECT number, lat, lng, count(*) AS n FROM r
  WHERE regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') AND regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
    AND NOT (CAST(trim(CASE WHEN regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN lat END) AS DOUBLE) = 0
         AND CAST(trim(CASE WHEN regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN lng END) AS DOUBLE) = 0)
  GROUP BY ALL
),
town AS (
  SELECT number, arg_min(commune, (-n, commune)) AS town
  FROM (SELECT number, commune, count(*) AS n FROM r WHERE commune IS NOT NULL AND number IN (SELECT number FROM usable) GROUP BY ALL)
  GROUP BY number
),
one AS (
  SELECT number, snapshot_id, status,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(available_bikes) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(available_bike_stands) AS DOUBLE) END AS free
  FROM r QUALIFY row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) = 1
),
s AS (
  SELECT number, town, snapshot_id, CASE WHEN status = 'OPEN' AND bikes + free > 0 THEN bikes / (bikes + free) ELSE 0.0 END AS ratio
  FROM one JOIN town USING (number)
),
pairs AS (
  SELECT a.number, b.number AS other, corr(a.ratio, b.ratio) AS correlation, count(*) AS common
  FROM s AS a JOIN s AS b ON a.town = b.town AND a.snapshot_id = b.snapshot_id AND a.number <> b.number
  GROUP BY ALL
  HAVING count(*) >= 50 AND min(a.ratio) < max(a.ratio) AND min(b.ratio) < max(b.ratio)
)
SELECT number, CAST(row_number() OVER (PARTITION BY number ORDER BY round(correlation, 12) DESC, other) AS INTEGER) AS rank, other, correlation, common
FROM pairs QUALIFY rank <= 5
