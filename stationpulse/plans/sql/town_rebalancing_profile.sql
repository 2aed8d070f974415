WITH ser AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number, snapshot_id ORDER BY reading_id DESC) AS rn
    FROM station_readings
  ) WHERE rn = 1
), b AS (
  SELECT number, snapshot_id, fetched_at, commune, CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes FROM ser
),
p AS (
  SELECT number, fetched_at, commune, bikes, bikes - lag(bikes) OVER w AS delta,
    row_number() OVER w AS i, lag(bikes) OVER w AS prev
  FROM b WINDOW w AS (PARTITION BY number ORDER BY fetched_at, snapshot_id)
),
d AS (SELECT * FROM p WHERE i > 1 AND bikes IS NOT NULL AND prev IS NOT NULL),
f AS (
  SELECT commune AS town, date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start,
    coalesce(sum(-delta) FILTER (WHERE delta < 0), 0.0) AS taken,
    coalesce(sum(delta) FILTER (WHERE delta > 0), 0.0) AS returned
  FROM d WHERE commune IS NOT NULL GROUP BY ALL
),
fl AS (
  SELECT town, CAST(hour(hour_start) AS INTEGER) AS hour, count(*) AS hours_seen,
    avg(taken) AS mean_taken, avg(returned) AS mean_returned, avg(returned - taken) AS mean_net
  FROM f GROUP BY ALL
),
em AS (
  SELECT commune AS town, CAST(hour(timezone('UTC', fetched_at)) AS INTEGER) AS hour,
    avg(CASE WHEN coalesce((CASE WHEN regexp_full_match(available_bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
      THEN CAST(regexp_extract(available_bikes, '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END) = 0, false)
      THEN 1.0 ELSE 0.0 END) AS empty_share
  FROM ser WHERE status = 'OPEN' AND commune IS NOT NULL GROUP BY ALL
)
SELECT fl.town, fl.hour, fl.hours_seen, fl.mean_taken, fl.mean_returned, fl.mean_net, em.empty_share,
  greatest(0.0, -fl.mean_net) AS bikes_to_bring
FROM fl LEFT JOIN em USING (town, hour)
