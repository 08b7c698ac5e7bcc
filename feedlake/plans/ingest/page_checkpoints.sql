WITH
${pages}
SELECT run_id, page_skip, records, loaded, strftime(latest, '%Y-%m-%dT00:00:00Z') AS page_latest,
    (sum(loaded) OVER so_far)::BIGINT AS total_processed,
    strftime(max(latest) OVER so_far, '%Y-%m-%dT00:00:00Z') AS last_sync_date,
    page_skip + CASE WHEN records >= page_limit THEN page_limit ELSE 0 END AS last_cursor
FROM last_pages
WINDOW so_far AS (PARTITION BY run_id ORDER BY page_skip)
