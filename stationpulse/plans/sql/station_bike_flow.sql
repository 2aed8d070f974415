WITH ser AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
), b AS (
  SELECT number, snapshot_id, fetched_at, commune, CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes FROM ser
),
p AS (
  SELECT number, fetched_at, commune, bikes, bikes - lag(bikes) OVER w AS delta,
    row_number() OVER w AS i, lag(bikes) OVER w AS prev
  FROM b WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
),
d AS (SELECT * FROM p WHERE i > 1 AND bikes IS NOT NULL AND prev IS NOT NULL)
SELECT number, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
  coalesce(sum(-delta) FILTER (WHERE delta < 0), 0.0) AS taken,
  coalesce(sum(delta) FILTER (WHERE delta > 0), 0.0) AS returned, count(*) AS pairs
FROM d GROUP BY ALL
