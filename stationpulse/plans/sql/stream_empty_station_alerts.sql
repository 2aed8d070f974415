WITH r AS (
  SELECT DISTINCT ON (reading_id) reading_id, number, fetched_at, received_at,
    coalesce(status = 'OPEN' AND (CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
      THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END) = 0, false) AS e
  FROM station_readings
),
o AS (SELECT *, lag(e) OVER (PARTITION BY number ORDER BY received_at, reading_id) AS prev FROM r)
SELECT reading_id, number, fetched_at, received_at FROM o WHERE e AND NOT coalesce(prev, false)
