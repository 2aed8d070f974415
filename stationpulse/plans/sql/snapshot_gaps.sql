WITH t AS (SELECT DISTINCT fetched_at FROM station_readings),
n AS (SELECT fetched_at AS from_at, lead(fetched_at) OVER (ORDER BY fetched_at) AS to_at FROM t)
SELECT from_at, to_at, (epoch_us(to_at) - epoch_us(from_at)) / 6e7 AS gap_minutes
FROM n WHERE to_at IS NOT NULL AND (epoch_us(to_at) - epoch_us(from_at)) / 6e7 > 90
