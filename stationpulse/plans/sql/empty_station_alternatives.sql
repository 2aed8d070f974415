WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings),
u AS (
  SELECT number, lat, lng FROM r
  WHERE CASE WHEN regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lat, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lng, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END IS NOT NULL AND NOT (CASE WHEN regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lat, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END = 0 AND CASE WHEN regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lng, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END = 0)
),
pc AS (SELECT number, lat, lng, count(*) AS n FROM u GROUP BY ALL),
p AS (SELECT number, arg_min({'lat': lat, 'lng': lng}, (-n, lat, lng)) AS best FROM pc GROUP BY number),
tc AS (SELECT number, commune, count(*) AS n FROM r WHERE commune IS NOT NULL GROUP BY ALL),
t AS (SELECT number, arg_min(commune, (-n, commune)) AS commune FROM tc GROUP BY number),
c AS (SELECT number, count(*) AS readings FROM r GROUP BY number),
pos AS (
  SELECT p.number, CAST(regexp_extract(best.lat, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS lat,
    CAST(regexp_extract(best.lng, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS lng, t.commune, c.readings
  FROM p LEFT JOIN t USING (number) JOIN c USING (number)
)
, d AS (
  SELECT a.number, b.number AS neighbour, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
  FROM pos a JOIN pos b ON a.number <> b.number
),
one AS (
  SELECT number, snapshot_id, status, CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes
  FROM station_readings
  QUALIFY row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) = 1
), e AS (SELECT number, snapshot_id FROM one JOIN pos USING (number) WHERE status = 'OPEN' AND bikes = 0),
o AS (SELECT number AS neighbour, snapshot_id FROM one WHERE status = 'OPEN' AND bikes >= 1),
best AS (
  SELECT e.number, e.snapshot_id, min(d.distance_km) AS km
  FROM e JOIN d ON d.number = e.number AND d.distance_km <= 0.5 JOIN o ON o.neighbour = d.neighbour AND o.snapshot_id = e.snapshot_id
  GROUP BY ALL
)
SELECT number, count(*) AS empty_readings, count(km) AS with_alternative, avg(km) AS mean_distance_km
FROM e LEFT JOIN best USING (number, snapshot_id) GROUP BY number
