WITH d AS (SELECT doc_id, fetched_at, source_path, try(decode(body)) AS t FROM feed_documents),
v AS (
  SELECT doc_id, fetched_at, t FROM d
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false)
)
, e AS (SELECT unnest(json_extract(t, '$.values[*]')) AS el FROM v),
total AS (SELECT count(*) AS n FROM e),
kv AS (SELECT el, unnest(json_keys(el)) AS k FROM e WHERE json_type(el) = 'OBJECT'),
typed AS (
  SELECT k, json_type(el, '$."' || k || '"') AS kind,
    TRY_CAST(json_extract_string(el, '$."' || k || '"') AS DOUBLE) AS num
  FROM kv
),
flags AS (
  SELECT k, kind <> 'NULL' AS present,
    kind IN ('UBIGINT', 'BIGINT', 'HUGEINT') OR (kind = 'DOUBLE' AND num = floor(num)) AS is_int,
    kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AS is_num,
    kind = 'BOOLEAN' AS is_bool
  FROM typed
)
SELECT k AS field,
  CASE WHEN count(*) FILTER (WHERE present) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE present AND NOT is_int) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE present AND NOT is_num) = 0 THEN 'double'
       WHEN count(*) FILTER (WHERE present AND NOT is_bool) = 0 THEN 'boolean'
       ELSE 'string' END AS data_type,
  count(*) FILTER (WHERE present) < (SELECT n FROM total) AS nullable
FROM flags GROUP BY k
