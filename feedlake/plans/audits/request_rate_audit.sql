WITH requests AS (
    SELECT run_id, epoch_us(fetched_at) AS micros, coalesce(api_key, '') AS account
    FROM feed_pages LEFT JOIN sync_runs USING (run_id)
)
SELECT account_run_id, make_timestamp(micros)::DATE AS day, account != '' AS has_key, count(*) AS requests,
    max(in_minute) AS peak_per_minute, count(*) FILTER (in_minute > 240) AS over_minute_limit,
    count(*) > CASE WHEN account != '' THEN 120000 ELSE 1000 END AS over_daily_limit
FROM (
    SELECT *, min(run_id) OVER (PARTITION BY account) AS account_run_id,
        count(*) OVER (PARTITION BY account ORDER BY micros RANGE 59999999 PRECEDING) AS in_minute
    FROM requests
)
GROUP BY account, account_run_id, day
