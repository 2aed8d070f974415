WITH r AS (
  SELECT DISTINCT ON (reading_id) reading_id, number, fetched_at, commune,
    nullif(regexp_replace(commune, '^\s+|\s+$', '', 'g'), '') AS spelling,
    CASE WHEN regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lat, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS y,
    CASE WHEN regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lng, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS stands
  FROM station_readings
),
n AS (SELECT spelling, count(*) AS n FROM r WHERE spelling IS NOT NULL GROUP BY spelling),
t AS (SELECT upper(spelling) AS folded, arg_min(spelling, (-n, spelling)) AS town FROM n GROUP BY 1),
v AS (
  SELECT r.*, t.town AS own_town, y IS NOT NULL AND x IS NOT NULL AND NOT (y = 0 AND x = 0) AS placed,
    CASE WHEN stands >= 0 THEN stands END AS own_capacity
  FROM r LEFT JOIN t ON t.folded = upper(r.spelling)
),
p AS (SELECT *, CASE WHEN placed THEN y END AS own_lat, CASE WHEN placed THEN x END AS own_lng FROM v),
f AS (
  SELECT *,
    coalesce(last_value(own_town IGNORE NULLS) OVER before, first_value(own_town IGNORE NULLS) OVER later) AS town,
    coalesce(last_value(own_lat IGNORE NULLS) OVER before, first_value(own_lat IGNORE NULLS) OVER later) AS lat,
    coalesce(last_value(own_lng IGNORE NULLS) OVER before, first_value(own_lng IGNORE NULLS) OVER later) AS lng,
    coalesce(last_value(own_capacity IGNORE NULLS) OVER before, first_value(own_capacity IGNORE NULLS) OVER later) AS capacity
  FROM p
  WINDOW before AS (PARTITION BY number ORDER BY fetched_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    later AS (PARTITION BY number ORDER BY fetched_at, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT reading_id, number, town, lat, lng, capacity,
  (own_town IS NULL AND town IS NOT NULL) OR (own_lat IS NULL AND lat IS NOT NULL)
    OR (own_capacity IS NULL AND capacity IS NOT NULL) OR town IS DISTINCT FROM commune AS mended
FROM f
