WITH ser AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
), s AS (
  SELECT number, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
    coalesce(status = 'OPEN' AND (CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END) = 0, false) AS e,
    CASE WHEN lead(fetched_at) OVER w IS NULL THEN 0.0 ELSE least((epoch_us(lead(fetched_at) OVER w) - epoch_us(fetched_at)) / 6e7, 120.0) END AS span
  FROM ser WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
),
epd AS (
  SELECT number, day, sum(CASE WHEN e THEN span ELSE 0.0 END) AS empty_minutes, sum(span) AS observed_minutes
  FROM s GROUP BY ALL
)
SELECT * FROM epd
