SELECT request_id, row_key AS recall_number, min(received_at) AS first_matched_at, max(received_at) AS last_matched_at
FROM (
    UNPIVOT (SELECT recall_number AS row_key, * EXCLUDE (delivery_id, openfda) FROM recall_feed)
    ON COLUMNS(* EXCLUDE (row_key, received_at)) INTO NAME field_name VALUE value
) JOIN search_requests USING (field_name)
WHERE row_key IS NOT NULL AND kind = 'match' AND regexp_matches(term, '[\p{L}\p{N}]') AND contains(
    ' ' || array_to_string(regexp_extract_all(lower(value), '[\p{L}\p{N}]+'), ' ') || ' ',
    ' ' || array_to_string(regexp_extract_all(lower(term), '[\p{L}\p{N}]+'), ' ') || ' ')
GROUP BY ALL
