SELECT DISTINCT *, CASE
    WHEN recall_number IS NULL THEN 'missing_key'
    WHEN recall_number NOT IN (SELECT recall_number FROM recalls) THEN 'unknown_key'
    WHEN operation = 'update' AND coalesce(field_name, '') NOT IN (
        SELECT column_name FROM (DESCRIBE recalls) WHERE column_type = 'VARCHAR' AND column_name != 'recall_number'
    ) THEN 'unknown_field' END AS reason
FROM (
    SELECT 'update' AS operation, update_id AS operation_id, issued_at, recall_number, field_name FROM recall_updates
    UNION ALL
    SELECT 'delete', delete_id, issued_at, recall_number, NULL FROM recall_deletes
)
WHERE reason IS NOT NULL
