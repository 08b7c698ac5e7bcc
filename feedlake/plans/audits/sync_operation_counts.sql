WITH
${versions},
operations (day, kind) AS (
    SELECT day, CASE WHEN previous IS NULL THEN 'inserted' WHEN fields IS DISTINCT FROM previous THEN 'changed'
                     ELSE 'unchanged' END
    FROM versions
    UNION ALL SELECT day, 'rejected' FROM deliveries WHERE recall_number IS NULL
    UNION ALL SELECT DISTINCT ON (update_id) make_timestamp(epoch_us(issued_at))::DATE, 'update' FROM recall_updates
    UNION ALL SELECT DISTINCT ON (delete_id) make_timestamp(epoch_us(issued_at))::DATE, 'delete' FROM recall_deletes
)
SELECT day, count(*) FILTER (kind = 'inserted') AS inserted, count(*) FILTER (kind = 'changed') AS changed,
    count(*) FILTER (kind = 'unchanged') AS unchanged, count(*) FILTER (kind = 'rejected') AS rejected,
    count(*) FILTER (kind = 'update') AS updates, count(*) FILTER (kind = 'delete') AS deletes,
    ((SELECT count(*) FROM recalls) + sum(inserted) OVER (ORDER BY day))::BIGINT AS table_rows
FROM operations
GROUP BY day
