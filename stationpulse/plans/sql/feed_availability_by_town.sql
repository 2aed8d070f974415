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
, s AS (
  SELECT doc_id, fetched_at, json_extract_string(el, '$.commune') AS town, json_extract_string(el, '$.status') AS status,
    CASE WHEN regexp_full_match(json_extract_string(el, '$.available_bikes'), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(json_extract_string(el, '$.available_bikes'), '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS bikes,
    CASE WHEN regexp_full_match(json_extract_string(el, '$.available_bike_stands'), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN CAST(regexp_extract(json_extract_string(el, '$.available_bike_stands'), '([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS free
  FROM e
)
SELECT doc_id, max(fetched_at) AS fetched_at, town,
  100.0 * avg(CASE WHEN status = 'OPEN' AND bikes IS NOT NULL AND free IS NOT NULL AND bikes + free > 0
                   THEN bikes / (bikes + free) ELSE 0.0 END) AS percent,
  count(*) AS stations
FROM s WHERE town IS NOT NULL GROUP BY doc_id, town
