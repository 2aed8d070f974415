WITH r AS (
  SELECT DISTINCT ON (reading_id) CAST(timezone('UTC', fetched_at) AS DATE) AS day,
    (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS delay
  FROM station_readings
)
SELECT day, count(*) AS readings, quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.99) AS p99,
  max(delay) AS max_delay, count(*) FILTER (WHERE delay > 3600) AS late
FROM r GROUP BY day
