WITH
${pages}
SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month,
    CASE WHEN envelope IS NOT NULL THEN 'ok' WHEN http_status = 200 THEN 'bad_body'
         WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 429 THEN 'rate_limited'
         WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome,
    count(*) AS requests, count(*) FILTER (attempt > 1) AS retries, count(DISTINCT run_id) AS runs,
    count(*) FILTER (envelope IS NULL AND answered_later) AS recovered
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM answers later
        WHERE later.run_id = r.run_id AND later.page_skip = r.page_skip
            AND (later.fetched_at, later.fetch_id) > (r.fetched_at, r.fetch_id)
    ) AS answered_later
    FROM responses r
)
GROUP BY month, outcome
