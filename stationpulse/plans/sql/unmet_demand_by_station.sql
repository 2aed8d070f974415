WITH one AS (
  SELECT number, snapshot_id, fetched_at, status = 'OPEN' AS is_open,
    CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(available_bike_stands, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bike_stands, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM station_readings
  QUALIFY row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) = 1
), spans AS (
  SELECT *, hour(timezone('UTC', fetched_at)) AS h, lead(bikes) OVER w - bikes AS change,
    CASE WHEN lead(fetched_at) OVER w IS NOT NULL THEN least((epoch_us(lead(fetched_at) OVER w) - epoch_us(fetched_at)) / 6e7, 120.0) END AS minutes
  FROM one WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
), hours AS (
  SELECT number, h,
    coalesce(sum(minutes) FILTER (is_open AND bikes = 0), 0) AS empty_minutes,
    coalesce(sum(minutes) FILTER (is_open AND free = 0), 0) AS full_minutes,
    sum(greatest(-change, 0)) FILTER (is_open AND bikes > 0 AND change IS NOT NULL)
      / nullif(sum(minutes) FILTER (is_open AND bikes > 0 AND change IS NOT NULL), 0) AS rental_rate,
    sum(greatest(change, 0)) FILTER (is_open AND free > 0 AND change IS NOT NULL)
      / nullif(sum(minutes) FILTER (is_open AND free > 0 AND change IS NOT NULL), 0) AS return_rate
  FROM spans GROUP BY ALL
)
SELECT number, sum(empty_minutes) AS empty_minutes, sum(coalesce(rental_rate, 0) * empty_minutes) AS lost_rentals,
  sum(full_minutes) AS full_minutes, sum(coalesce(return_rate, 0) * full_minutes) AS lost_returns
FROM hours GROUP BY number
