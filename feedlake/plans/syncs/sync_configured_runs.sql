WITH
${pages},
${settings},
runs AS (
    SELECT run_id, budget, strftime(saved_day, '%Y%m%d') AS since, CASE
        WHEN coalesce(api_key, '') = '' OR NOT regexp_full_match(page_limit, '[0-9]{1,9}')
             OR NOT regexp_full_match(max_records, '[0-9]{1,9}') THEN 'rejected'
        WHEN coalesce(sync_mode, 'incremental') = 'incremental' AND saved_day IS NOT NULL THEN 'incremental'
        ELSE 'full' END AS outcome
    FROM settings
),
loadable AS (
    SELECT elements.* FROM elements JOIN runs USING (run_id)
    WHERE recall_number IS NOT NULL AND (outcome = 'full' OR report_date >= since)
),
taken AS (
    SELECT run_id, fetch_id, coalesce(wanted, 0) AS loads
    FROM last_pages JOIN runs USING (run_id)
    LEFT JOIN (SELECT fetch_id, count(*) AS wanted FROM loadable GROUP BY ALL) USING (fetch_id)
    WHERE outcome != 'rejected'
    WINDOW earlier AS (PARTITION BY run_id ORDER BY page_skip ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(sum(wanted) OVER earlier, 0) < budget
        AND NOT coalesce(bool_or(records < page_limit) OVER earlier, false)
),
winners AS (
    SELECT run_id, recall_number NOT IN (SELECT recall_number FROM recalls) AS added
    FROM loadable SEMI JOIN taken USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
)
SELECT run_id, outcome,
    (SELECT count(*) FROM taken WHERE taken.run_id = runs.run_id) AS pages,
    (SELECT coalesce(sum(loads), 0)::BIGINT FROM taken WHERE taken.run_id = runs.run_id) AS loaded,
    (SELECT count(*) FROM winners WHERE winners.run_id = runs.run_id) AS rows_won,
    (SELECT count(*) FROM winners WHERE winners.run_id = runs.run_id AND added) AS rows_added
FROM runs
