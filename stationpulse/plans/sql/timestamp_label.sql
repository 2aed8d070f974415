WITH v AS (
  SELECT last_update,
    CASE WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S') END AS t
  FROM (SELECT DISTINCT last_update FROM station_readings)
)
SELECT last_update,
  CASE WHEN t IS NOT NULL THEN
    monthname(t) || ' ' || day(t) || ' ' || year(t) || ', ' || hour(t) || ':' || minute(t) || ':' || second(t)
  END AS label
FROM v
