WITH ser AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
)
, m AS (
  SELECT number, fetched_at, last_update,
    (last_update IS NOT NULL AND last_update <> 'None') AS v,
    lag(last_update) OVER w AS prev
  FROM ser WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
),
g AS (
  SELECT *, sum(CASE WHEN v AND prev = last_update THEN 0 ELSE 1 END)
              OVER (PARTITION BY number ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS run
  FROM m
)
SELECT number, any_value(last_update) AS last_update, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
  count(*) AS readings
FROM g WHERE v GROUP BY number, run HAVING count(*) >= 3
