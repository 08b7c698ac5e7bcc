WITH RECURSIVE
${cells},
loaded AS (SELECT * FROM elements WHERE recall_number IS NOT NULL),
${synced},
invocations AS (
    SELECT fetch_id,
        CASE WHEN sum(loaded) OVER (ORDER BY fetched_at, fetch_id) - loaded < ceil(sum(loaded) OVER () / 2)
             THEN 1 ELSE 2 END AS invocation
    FROM answers
)
SELECT recall_number, fetch_id, position, invocation, status, classification, synced.report_date
FROM loaded JOIN invocations USING (fetch_id) JOIN synced USING (recall_number)
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
