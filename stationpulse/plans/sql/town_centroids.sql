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
, ce AS (
  SELECT commune, count(*) AS stations, avg(lat) AS clat, avg(lng) AS clng FROM pos WHERE commune IS NOT NULL GROUP BY commune
)
SELECT ce.commune, ce.stations, ce.clat AS lat, ce.clng AS lng,
  max(2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(p.lat - ce.clat) / 2), 2) + cos(radians(ce.clat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - ce.clng) / 2), 2))))) AS max_km
FROM ce JOIN pos p ON p.commune = ce.commune GROUP BY ALL
