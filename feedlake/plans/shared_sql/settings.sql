settings AS (
    SELECT *,
        CASE WHEN regexp_full_match(max_records, '[0-9]{1,9}') THEN max_records::BIGINT ELSE 10000 END AS budget,
        CASE WHEN regexp_matches(last_sync_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND last_sync_date >= '0001'
             THEN try_cast(left(last_sync_date, 10) AS DATE) END AS saved_day
    FROM sync_runs
)
