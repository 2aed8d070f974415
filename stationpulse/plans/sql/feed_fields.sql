WITH d AS (SELECT doc_id, fetched_at, source_path, try(decode(body)) AS t FROM feed_documents),
v AS (
  SELECT doc_id, fetched_at, t FROM d
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false)
)
, f AS (SELECT doc_id, json_extract_string(t, '$.fields[*]') AS names FROM v)
SELECT doc_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS field FROM f
