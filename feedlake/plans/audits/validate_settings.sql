WITH
${settings}
SELECT run_id,
    CASE WHEN problem IS NOT NULL THEN 'rejected'
         WHEN coalesce(sync_mode, 'incremental') = 'incremental' AND saved_day IS NOT NULL THEN 'incremental'
         ELSE 'full' END AS outcome,
    problem, saved_day, budget
FROM (
    SELECT *, CASE WHEN coalesce(api_key, '') = '' THEN 'missing_api_key'
                   WHEN NOT regexp_full_match(page_limit, '[0-9]{1,9}') THEN 'invalid_page_limit'
                   WHEN NOT regexp_full_match(max_records, '[0-9]{1,9}') THEN 'invalid_max_records' END AS problem
    FROM settings
)
