WITH RECURSIVE
${pages},
${settings},
last_answers AS (
    SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY run_id, page_skip ORDER BY fetch_id DESC) = 1
),
walk AS (
    SELECT run_id, budget, coalesce(last_cursor, 0) AS page_skip, 0::BIGINT AS loaded, NULL::DATE AS pending_max,
        false AS finished
    FROM settings
    UNION ALL
    SELECT run_id, budget, page_skip + greatest(page_limit, 1), walk.loaded + last_answers.loaded,
        greatest(pending_max, latest), records < page_limit
    FROM walk JOIN last_answers USING (run_id, page_skip)
    WHERE NOT finished AND walk.loaded < budget
)
SELECT run_id, finished, loaded, pending_max, coalesce(total_processed, 0) + loaded AS total_processed,
    CASE WHEN finished THEN 0 ELSE page_skip END AS last_cursor,
    CASE WHEN finished THEN greatest(saved_day, pending_max) ELSE saved_day END AS last_sync_date
FROM walk JOIN settings USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_skip DESC) = 1
