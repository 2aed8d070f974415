WITH d AS (SELECT snapshot_id, fetched_at, try(decode(body)) AS t FROM snapshot_files),
e AS (
  SELECT snapshot_id, fetched_at, unnest(els) AS el, generate_subscripts(els, 1) AS position
  FROM (SELECT snapshot_id, fetched_at, json_extract(t, '$.values[*]') AS els FROM d
        WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
          AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false))
)
SELECT snapshot_id, fetched_at, json_extract_string(el, '$.number') AS number, json_extract_string(el, '$.name') AS name,
  json_extract_string(el, '$.address') AS address, json_extract_string(el, '$.address2') AS address2,
  json_extract_string(el, '$.commune') AS commune, json_extract_string(el, '$.lat') AS lat, json_extract_string(el, '$.lng') AS lng,
  json_extract_string(el, '$.status') AS status, json_extract_string(el, '$.available_bikes') AS available_bikes,
  json_extract_string(el, '$.available_bike_stands') AS available_bike_stands, json_extract_string(el, '$.bike_stands') AS bike_stands,
  json_extract_string(el, '$.availability') AS availability, json_extract_string(el, '$.last_update') AS last_update,
  json_extract_string(el, '$.zone') AS zone
FROM e
WHERE number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM station_readings AS r WHERE r.snapshot_id = e.snapshot_id AND r.number = json_extract_string(e.el, '$.number'))
QUALIFY row_number() OVER (PARTITION BY snapshot_id, number ORDER BY position DESC) = 1
