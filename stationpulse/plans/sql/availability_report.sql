WITH r AS (
  SELECT DISTINCT ON (reading_id) *,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM station_readings
),
s AS (
  SELECT *, commune AS town,
    CASE WHEN status = 'OPEN' AND bikes IS NOT NULL AND free IS NOT NULL AND bikes + free > 0
         THEN bikes / (bikes + free) ELSE 0.0 END AS ratio
  FROM r
)
, t AS (
  SELECT town, 100.0 * avg(ratio) AS percent FROM s WHERE town IS NOT NULL GROUP BY town
),
lines AS (
  SELECT 0 AS section, NULL AS k, 'Average availability of bikes in stations by town:' AS line
  UNION ALL
  SELECT 1, town,
    printf('%-18s %3s %%', upper(substr(lower(town), 1, 1)) || substr(lower(town), 2),
      CASE WHEN round_even(percent, 0) = 0 AND percent < 0 THEN '-0' ELSE CAST(CAST(round_even(percent, 0) AS BIGINT) AS VARCHAR) END)
  FROM t
  UNION ALL
  SELECT 2, NULL, (SELECT monthname(m) || ' ' || day(m) || ' ' || year(m) || ', ' || hour(m) || ':' || minute(m) || ':' || second(m)
                   FROM (SELECT timezone('UTC', max(fetched_at)) AS m FROM station_readings))
)
SELECT CAST(row_number() OVER (ORDER BY section, k) AS INTEGER) AS line_no, line FROM lines
