WITH
${pages},
offsets AS (
    SELECT run_id, page_skip, count(*) AS fetches, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_id,
        last(fetch_id ORDER BY fetched_at, fetch_id) AS last_id
    FROM answers WHERE is_page GROUP BY run_id, page_skip HAVING fetches > 1
),
keys AS (
    SELECT run_id, page_skip, bool_or(fetch_id = first_id) AS in_first, bool_or(fetch_id = last_id) AS in_last
    FROM elements JOIN offsets USING (run_id, page_skip) WHERE recall_number IS NOT NULL
    GROUP BY run_id, page_skip, recall_number
)
SELECT run_id, page_skip, fetches, (count(*) FILTER (in_first AND in_last))::INT AS keys_kept,
    (count(*) FILTER (in_first AND NOT in_last))::INT AS keys_lost,
    (count(*) FILTER (in_last AND NOT in_first))::INT AS keys_gained
FROM offsets LEFT JOIN keys USING (run_id, page_skip)
GROUP BY run_id, page_skip, fetches
