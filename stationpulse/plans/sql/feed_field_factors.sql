WITH d AS (SELECT doc_id, fetched_at, source_path, try(decode(body)) AS t FROM feed_documents),
v AS (
  SELECT doc_id, fetched_at, t FROM d
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false)
)
, e AS (
  SELECT unnest(json_extract(t, '$.values[*]')) AS el FROM v
  WHERE list_contains(json_extract_string(t, '$.fields[*]'), 'zone')
)
SELECT DISTINCT json_extract_string(el, '$.zone') AS value FROM e
