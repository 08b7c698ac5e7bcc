SELECT recalls.* REPLACE (coalesce(deleted_at, _synced_at) AS _synced_at,
    _deleted OR deleted_at IS NOT NULL AS _deleted)
FROM recalls
LEFT JOIN (SELECT recall_number, max(issued_at) AS deleted_at FROM recall_deletes GROUP BY ALL) USING (recall_number)
