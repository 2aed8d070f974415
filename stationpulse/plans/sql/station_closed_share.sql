WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings)
SELECT number, count(*) AS readings, count(*) FILTER (WHERE status = 'CLOSED') AS closed_readings,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('OPEN', 'CLOSED')) AS other_readings,
  count(*) FILTER (WHERE status = 'CLOSED') / count(*) AS closed_share
FROM r GROUP BY number
