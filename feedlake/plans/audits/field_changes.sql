WITH
${versions}
SELECT * FROM (
    SELECT delivery_id, unnest(json_keys(to_json(fields))) AS field_name, recall_number, received_at,
        unnest(json_extract_string(to_json(previous), '$.*')) AS old_value,
        unnest(json_extract_string(to_json(fields), '$.*')) AS new_value
    FROM versions WHERE previous IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
