WITH d AS (SELECT doc_id, fetched_at, source_path, try(decode(body)) AS t FROM feed_documents),
v AS (
  SELECT doc_id, fetched_at, t FROM d
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false)
)
, e AS (
  SELECT doc_id, fetched_at, unnest(els) AS el, generate_subscripts(els, 1) AS position
  FROM (SELECT doc_id, fetched_at, json_extract(t, '$.values[*]') AS els FROM v)
)
SELECT doc_id, fetched_at, CAST(position AS INTEGER) AS position,
  json_extract_string(el, '$.number') AS number,
  json_extract_string(el, '$.name') AS name,
  json_extract_string(el, '$.address') AS address,
  json_extract_string(el, '$.address2') AS address2,
  json_extract_string(el, '$.commune') AS commune,
  json_extract_string(el, '$.lat') AS lat,
  json_extract_string(el, '$.lng') AS lng,
  json_extract_string(el, '$.bike_stands') AS bike_stands,
  json_extract_string(el, '$.status') AS status,
  json_extract_string(el, '$.available_bikes') AS available_bikes,
  json_extract_string(el, '$.available_bike_stands') AS available_bike_stands,
  json_extract_string(el, '$.availability') AS availability,
  json_extract_string(el, '$.last_update') AS last_update,
  json_extract_string(el, '$.zone') AS zone
FROM e
