WITH RECURSIVE
${pages},
offsets AS (
    SELECT run_id, page_skip, coalesce(min(number) FILTER (answered), count(*)) AS attempts,
        arg_min(fetch_id, number) FILTER (answered) AS fetch_id, arg_min(records, number) FILTER (answered) AS records
    FROM (
        SELECT *, envelope IS NOT NULL AS answered, coalesce(len(items), 0) AS records,
            row_number() OVER (PARTITION BY run_id, page_skip ORDER BY fetched_at, fetch_id) AS number
        FROM responses
    )
    WHERE number <= 3
    GROUP BY ALL
),
walk AS (
    SELECT run_id, 0::BIGINT AS page_skip, least(greatest(min(page_limit), 1), 1000) AS step
    FROM feed_pages GROUP BY run_id
    UNION ALL
    SELECT run_id, page_skip + step, step FROM walk JOIN offsets USING (run_id, page_skip) WHERE records >= step
)
SELECT run_id, page_skip,
    CASE WHEN records IS NULL THEN 'failed' WHEN records >= step THEN 'full' WHEN records = 0 THEN 'empty'
         ELSE 'short' END AS outcome,
    coalesce(attempts, 0)::INT AS attempts, fetch_id, records::INT AS records
FROM walk LEFT JOIN offsets USING (run_id, page_skip)
