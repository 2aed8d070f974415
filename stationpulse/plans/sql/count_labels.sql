SELECT available_bikes, available_bike_stands,
  CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(available_bikes, '([+-]?[0-9]+)', 1) AS BIGINT) END AS bikes,
  CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+)', 1) AS BIGINT) END AS stands
FROM (SELECT DISTINCT available_bikes, available_bike_stands FROM station_readings)
