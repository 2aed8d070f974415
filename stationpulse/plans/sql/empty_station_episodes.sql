WITH ser AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
)
, m AS (
  SELECT number, fetched_at,
    coalesce(status = 'OPEN' AND (CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END) = 0, false) AS f,
    lead(fetched_at) OVER w AS next_at,
    lag(coalesce(status = 'OPEN' AND (CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END) = 0, false)) OVER w AS prev_f
  FROM ser WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
),
g AS (
  SELECT *, sum(CASE WHEN f AND NOT coalesce(prev_f, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY number ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS run
  FROM m
)
SELECT number, min(fetched_at) AS start_at, max(fetched_at) AS last_at,
  arg_max({'n': next_at}, fetched_at).n AS end_at, count(*) AS readings
FROM g WHERE f GROUP BY number, run
