WITH
${pages}
SELECT fetch_id, -1 AS position, run_id, 'unreadable_page' AS reason, 0 AS page_accepted, body AS raw
FROM responses WHERE http_status = 200 AND envelope IS NULL
UNION ALL
SELECT fetch_id, position, elements.run_id,
    CASE WHEN json_type(element) != 'OBJECT' THEN 'not_an_object'
         WHEN coalesce(json_type(element, '$.recall_number'), 'NULL') = 'NULL' THEN 'missing_key'
         ELSE 'key_not_text' END,
    loaded, element::VARCHAR
FROM elements JOIN answers USING (fetch_id) WHERE recall_number IS NULL
