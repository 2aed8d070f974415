WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY valid_from DESC, version_id DESC) AS rn
    FROM station_catalog WHERE valid_to IS NULL
  ) WHERE rn = 1
)
, lr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, received_at DESC, reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
),
f AS (
  SELECT number, name AS f_name, address AS f_address, commune AS f_commune,
    CASE WHEN regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lat, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS f_lat, CASE WHEN regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(lng, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS f_lng,
    CASE WHEN regexp_full_match(bike_stands, '\s*[0-9]+\s*') THEN TRY_CAST(trim(bike_stands) AS INTEGER) END AS f_cap
  FROM lr
),
j AS (SELECT * FROM cur JOIN f USING (number))
SELECT number, 'name' AS field, name AS register_value, f_name AS feed_value FROM j WHERE name <> f_name
UNION ALL SELECT number, 'address', address, f_address FROM j WHERE address <> f_address
UNION ALL SELECT number, 'commune', commune, f_commune FROM j WHERE commune <> f_commune
UNION ALL SELECT number, 'lat', printf('%.6f', lat), printf('%.6f', f_lat) FROM j WHERE abs(lat - f_lat) > 1e-6
UNION ALL SELECT number, 'lng', printf('%.6f', lng), printf('%.6f', f_lng) FROM j WHERE abs(lng - f_lng) > 1e-6
UNION ALL SELECT number, 'bike_stands', CAST(bike_stands AS VARCHAR), CAST(f_cap AS VARCHAR) FROM j WHERE bike_stands <> f_cap
