WITH RECURSIVE
${settings},
runs AS (
    SELECT run_id, started_at, budget, saved_day, greatest(coalesce(last_cursor, 0), 0) AS first_offset,
        coalesce(api_key, '') != '' AND regexp_full_match(coalesce(page_limit, '1'), '[0-9]{1,9}')
            AND regexp_full_match(coalesce(max_records, '1'), '[0-9]{1,9}') AS accepted,
        least(greatest(coalesce(try_cast(page_limit AS BIGINT), 1000), 1), 1000) AS page_size,
        CASE WHEN coalesce(sync_mode, 'incremental') = 'incremental' THEN strftime(saved_day, '%Y%m%d') END AS since
    FROM settings
),
decoded AS (
    SELECT run_id, record_id,
        CASE WHEN json_type(key_cell) = 'VARCHAR' THEN key_cell ->> '$' END AS recall_number,
        CASE WHEN json_type(day_cell) = 'VARCHAR' THEN day_cell ->> '$' END AS report_date
    FROM (
        -- Read from the end, since the last of repeated members counts.
        SELECT *, cells[list_position(names, 'recall_number')] AS key_cell,
            cells[list_position(names, 'report_date')] AS day_cell
        FROM (
            SELECT *, list_reverse(json_keys(try_cast(record AS JSON))) AS names,
                list_reverse(json_extract(try_cast(record AS JSON), '$.*')) AS cells
            FROM remote_records
        )
    )
),
feed AS MATERIALIZED (
    SELECT *, place - (place - first_offset) % page_size AS page_skip
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY record_id) - 1 AS place
        FROM decoded JOIN runs USING (run_id) WHERE accepted AND (since IS NULL OR report_date >= since)
    )
    WHERE place >= first_offset
),
pages AS MATERIALIZED (SELECT run_id, page_skip, count(*) AS records, count(recall_number) AS loads FROM feed GROUP BY ALL),
faults AS MATERIALIZED (
    SELECT run_id, page_skip, CASE
        WHEN NOT bool_or(attempt = 1) THEN 0 WHEN NOT bool_or(attempt = 2) THEN 1
        WHEN NOT bool_or(attempt = 3) THEN 2 ELSE 3 END AS failures
    FROM remote_faults GROUP BY run_id, page_skip
),
-- Each run's progress, one page at a time.
steps AS (
    SELECT run_id, CASE WHEN NOT accepted THEN 'rejected' END AS outcome,
        0::BIGINT AS requests, 0::BIGINT AS loaded, first_offset AS page_skip
    FROM runs
    UNION ALL
    SELECT run_id, CASE WHEN failures = 3 THEN 'failed' WHEN coalesce(records, 0) < page_size THEN 'finished' END,
        requests + least(coalesce(failures, 0) + 1, 3),
        loaded + CASE WHEN failures = 3 THEN 0 ELSE coalesce(loads, 0) END,
        page_skip + CASE WHEN failures = 3 THEN 0 ELSE coalesce(records, 0) END
    FROM steps JOIN runs USING (run_id)
    LEFT JOIN pages USING (run_id, page_skip) LEFT JOIN faults USING (run_id, page_skip)
    WHERE outcome IS NULL AND loaded < budget
),
ends AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requests DESC) = 1),
received AS (
    SELECT feed.* FROM feed JOIN ends USING (run_id) WHERE place < ends.page_skip AND recall_number IS NOT NULL
),
winners AS (
    SELECT run_id, recall_number NOT IN (SELECT recall_number FROM recalls) AS added FROM received
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY started_at DESC, record_id DESC) = 1
)
SELECT run_id, coalesce(outcome, 'budget') AS outcome, requests, loaded,
    page_skip - first_offset - loaded AS quarantined,
    CASE WHEN outcome = 'finished' THEN 0 ELSE page_skip END AS next_offset,
    greatest(saved_day, (
        SELECT max(try_strptime(report_date, '%Y%m%d')::DATE) FROM received
        WHERE received.run_id = runs.run_id AND ends.outcome = 'finished'
            AND regexp_full_match(report_date, '[0-9]{8}') AND report_date >= '0001'
    )) AS last_sync_date,
    (SELECT count(*) FROM winners WHERE winners.run_id = runs.run_id) AS rows_won,
    (SELECT count(*) FROM winners WHERE winners.run_id = runs.run_id AND added) AS rows_added
FROM runs JOIN ends USING (run_id)
