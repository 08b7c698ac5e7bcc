WITH
${pages},
${settings}
SELECT run_id, page_skip, fetch_id, loaded, (coalesce(sum(loaded) OVER earlier, 0) + loaded)::BIGINT AS total_loaded,
    budget
FROM last_pages JOIN (SELECT run_id, budget FROM settings) USING (run_id)
WINDOW earlier AS (PARTITION BY run_id ORDER BY page_skip ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY total_loaded - loaded < budget AND NOT coalesce(bool_or(records < page_limit) OVER earlier, false)
