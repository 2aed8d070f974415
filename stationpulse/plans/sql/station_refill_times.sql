WITH r AS (
  SELECT DISTINCT reading_id, number, fetched_at,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
      THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes
  FROM station_readings WHERE status = 'OPEN'
),
w AS (
  SELECT e.reading_id, e.number, e.fetched_at, min(s.fetched_at) AS refilled_at
  FROM r e LEFT JOIN r s ON s.number = e.number AND s.bikes >= 1 AND s.fetched_at > e.fetched_at
    AND s.fetched_at <= e.fetched_at + INTERVAL 6 HOURS
  WHERE e.bikes = 0 GROUP BY ALL
)
SELECT *, (epoch_us(refilled_at) - epoch_us(fetched_at)) / 6e7 AS wait_minutes FROM w
