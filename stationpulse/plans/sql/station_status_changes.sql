WITH ser AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
)
, m AS (
  SELECT number, fetched_at, status, lag(status) OVER w AS prev, row_number() OVER w AS i
  FROM ser WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
)
SELECT number, fetched_at AS changed_at, prev AS from_status, status AS to_status
FROM m WHERE i > 1 AND prev IS DISTINCT FROM status
