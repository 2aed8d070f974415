WITH r AS (
  SELECT DISTINCT ON (reading_id) number, fetched_at,
    CASE WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S') END AS u
  FROM station_readings
),
l AS (SELECT number, (epoch_us(timezone('UTC', fetched_at)) - epoch_us(u)) / 1e6 AS lag FROM r WHERE u IS NOT NULL)
SELECT number, count(*) AS readings, avg(lag) AS mean_lag, max(lag) AS max_lag,
  count(*) FILTER (WHERE lag > 1800) AS stale
FROM l GROUP BY number
