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
, s AS (
  SELECT number, avg(CASE WHEN status = 'OPEN' AND CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END IS NOT NULL
                           AND CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END + CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END > 0
                      THEN CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END / (CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END + CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END) ELSE 0.0 END) AS m,
    count(*) AS n
  FROM r GROUP BY number
)
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lng * 100) AS INTEGER) AS cell_lng,
  count(*) AS stations, 100.0 * sum(m * n) / sum(n) AS percent
FROM pos JOIN s USING (number) GROUP BY ALL
