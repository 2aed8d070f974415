WITH d AS (SELECT doc_id, source_path, try(decode(body)) AS t FROM feed_documents),
c AS (
  SELECT doc_id, source_path,
    CASE
      WHEN t IS NULL THEN 'invalid_utf8'
      WHEN NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'malformed_json'
      WHEN NOT coalesce(json_type(t, '$.fields') = 'ARRAY', false) THEN 'missing_fields'
      WHEN NOT coalesce(json_type(t, '$.values') = 'ARRAY', false) THEN 'missing_values'
    END AS reason
  FROM d
)
SELECT doc_id, source_path, reason FROM c WHERE reason IS NOT NULL
