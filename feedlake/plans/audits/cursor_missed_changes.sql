WITH
${versions},
cursors AS (
    SELECT day,
        greatest(DATE '2021-06-30', (SELECT max(reported_on) FROM deliveries WHERE day < days.day)) AS cursor_day
    FROM (SELECT DISTINCT day FROM deliveries) days
)
SELECT delivery_id, recall_number, CASE WHEN previous IS NULL THEN 'new' ELSE 'changed' END AS kind, cursor_day,
    (cursor_day - reported_on)::INT AS days_behind
FROM versions JOIN cursors USING (day)
WHERE reported_on < cursor_day AND (
    previous IS NULL OR fields.status IS DISTINCT FROM previous.status
    OR fields.classification IS DISTINCT FROM previous.classification
    OR fields.termination_date IS DISTINCT FROM previous.termination_date)
