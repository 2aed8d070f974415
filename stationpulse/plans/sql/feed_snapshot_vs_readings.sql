WITH d AS (SELECT snapshot_id, try(decode(body)) AS t FROM snapshot_files),
f AS (
  SELECT snapshot_id, t, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT'
    AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false) ELSE false END AS readable
  FROM d
),
e AS (
  SELECT snapshot_id, unnest(els) AS el, generate_subscripts(els, 1) AS position
  FROM (SELECT snapshot_id, json_extract(t, '$.values[*]') AS els FROM f WHERE readable)
),
file AS (
  SELECT snapshot_id, json_extract_string(el, '$.number') AS number, json_extract_string(el, '$.available_bikes') AS bikes,
    json_extract_string(el, '$.available_bike_stands') AS free
  FROM e WHERE number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY snapshot_id, number ORDER BY position DESC) = 1
),
store AS (
  SELECT snapshot_id, number, available_bikes AS bikes, available_bike_stands AS free
  FROM station_readings WHERE snapshot_id IN (SELECT snapshot_id FROM f WHERE readable)
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, number ORDER BY reading_id DESC) = 1
),
both_sides AS (
  SELECT snapshot_id, file.number IS NOT NULL AS in_file, store.number IS NOT NULL AS in_store,
    CASE WHEN regexp_full_match(file.bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(file.bikes) AS DOUBLE) END IS DISTINCT FROM
    CASE WHEN regexp_full_match(store.bikes, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(store.bikes) AS DOUBLE) END
    OR CASE WHEN regexp_full_match(file.free, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(file.free) AS DOUBLE) END IS DISTINCT FROM
    CASE WHEN regexp_full_match(store.free, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(store.free) AS DOUBLE) END AS differ
  FROM (SELECT *, snapshot_id AS s, number AS n FROM file) AS file FULL JOIN store USING (snapshot_id, number)
),
n AS (
  SELECT snapshot_id, count(*) FILTER (in_file) AS file_stations, count(*) FILTER (in_store) AS stored_stations,
    count(*) FILTER (in_file AND NOT in_store) AS only_in_file, count(*) FILTER (in_store AND NOT in_file) AS only_in_store,
    count(*) FILTER (in_file AND in_store AND differ) AS different_counts
  FROM both_sides GROUP BY snapshot_id
)
SELECT f.snapshot_id, readable,
  CASE WHEN readable THEN coalesce(file_stations, 0) END AS file_stations, CASE WHEN readable THEN coalesce(stored_stations, 0) END AS stored_stations,
  CASE WHEN readable THEN coalesce(only_in_file, 0) END AS only_in_file, CASE WHEN readable THEN coalesce(only_in_store, 0) END AS only_in_store,
  CASE WHEN readable THEN coalesce(different_counts, 0) END AS different_counts,
  CASE WHEN readable THEN coalesce(only_in_file + only_in_store + different_counts, 0) = 0 END AS same
FROM f LEFT JOIN n USING (snapshot_id)
