WITH
${pages}
SELECT fetch_id, position, elements.run_id, elements.page_skip + position AS record_offset, announced AS source_total,
    CASE WHEN json_type(envelope, '$.meta.last_updated') = 'VARCHAR'
         THEN json_extract_string(envelope, '$.meta.last_updated') END AS last_updated,
    ${json_type} AS json_type, recall_number, element::VARCHAR AS record
FROM elements JOIN responses USING (fetch_id)
