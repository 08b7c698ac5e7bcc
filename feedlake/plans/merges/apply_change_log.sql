WITH
${upserted},
target AS (SELECT * EXCLUDE (delivery_id) FROM upserted),
${updated},
last_deletes AS (
    SELECT recall_number, max(issued_at) AS deleted_at
    FROM recall_deletes JOIN target USING (recall_number)
    WHERE received_at IS NULL OR issued_at >= received_at
    GROUP BY recall_number
)
SELECT updated.* EXCLUDE (received_at, updated_at) REPLACE (
    coalesce(greatest(deleted_at, updated_at), _synced_at) AS _synced_at,
        _deleted OR deleted_at IS NOT NULL AS _deleted)
FROM updated LEFT JOIN last_deletes USING (recall_number)
