WITH k AS (
  SELECT body, arg_min(doc_id, (fetched_at, doc_id)) AS keep_doc_id FROM feed_documents GROUP BY body
)
SELECT d.doc_id, k.keep_doc_id, d.doc_id <> k.keep_doc_id AS duplicate
FROM feed_documents d JOIN k USING (body)
