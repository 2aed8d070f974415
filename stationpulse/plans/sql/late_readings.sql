WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings)
SELECT reading_id, number, fetched_at, received_at,
  (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS delay_seconds
FROM r WHERE (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 > 3600
