WITH d AS (SELECT doc_id, fetched_at, source_path, try(decode(body)) AS t FROM feed_documents),
v AS (
  SELECT doc_id, fetched_at, t FROM d
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND coalesce(json_type(t, '$.fields') = 'ARRAY', false) AND coalesce(json_type(t, '$.values') = 'ARRAY', false)
)
, dec AS (SELECT doc_id, list_distinct(json_extract_string(t, '$.fields[*]')) AS declared FROM v),
el AS (
  SELECT doc_id, unnest(els) AS el, generate_subscripts(els, 1) AS i
  FROM (SELECT doc_id, json_extract(t, '$.values[*]') AS els FROM v)
),
ek AS (
  SELECT doc_id, i, el, CASE WHEN json_type(el) = 'OBJECT' THEN json_keys(el) ELSE [] END AS keys FROM el
),
per_el AS (
  SELECT ek.doc_id, ek.i, ek.keys,
    NOT list_has_all(ek.keys, dec.declared) AS lacks,
    (SELECT count(*) FROM unnest(ek.keys) AS k(key)
     WHERE json_type(ek.el, '$."' || key || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS nums
  FROM ek JOIN dec USING (doc_id)
),
agg AS (
  SELECT doc_id, count(*) AS records, count(*) FILTER (WHERE lacks) AS missing,
    list_distinct(flatten(list(keys))) AS all_keys, sum(nums) AS nums
  FROM per_el GROUP BY doc_id
)
SELECT dec.doc_id, CAST(len(dec.declared) AS INTEGER) AS declared,
  CAST(coalesce(agg.records, 0) AS INTEGER) AS records,
  CAST(coalesce(agg.missing, 0) AS INTEGER) AS records_missing_declared,
  list_sort(list_filter(coalesce(agg.all_keys, []), lambda x: NOT list_contains(dec.declared, x))) AS undeclared_keys,
  CAST(coalesce(agg.nums, 0) AS BIGINT) AS numeric_values
FROM dec LEFT JOIN agg USING (doc_id)
