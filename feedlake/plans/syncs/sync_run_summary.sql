WITH RECURSIVE
${cells},
dated AS (SELECT *, year(make_timestamp(epoch_us(fetched_at))) AS run_year FROM elements),
-- A record that the cursor hides is too old to move it, so the cursor is a running maximum over all keyed records.
cursors AS (
    SELECT run_year,
        greatest(DATE '2021-06-30', (SELECT max(reported_on) FROM dated
            WHERE recall_number IS NOT NULL AND dated.run_year < years.run_year)) AS cursor_before,
        greatest(DATE '2021-06-30', (SELECT max(reported_on) FROM dated
            WHERE recall_number IS NOT NULL AND dated.run_year <= years.run_year)) AS cursor_after,
        bad_pages
    FROM (
        SELECT year(make_timestamp(epoch_us(fetched_at))) AS run_year,
            count(*) FILTER (http_status = 200 AND envelope IS NULL) AS bad_pages
        FROM responses GROUP BY ALL
    ) AS years
),
loaded AS (
    SELECT * FROM dated JOIN cursors USING (run_year)
    WHERE recall_number IS NOT NULL AND report_date >= strftime(cursor_before, '%Y%m%d')
),
new_keys AS (SELECT min(run_year) AS run_year FROM loaded ANTI JOIN recalls USING (recall_number) GROUP BY recall_number),
new_columns AS (
    SELECT min(run_year) AS run_year FROM loaded JOIN record_cells USING (fetch_id, position)
    WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE recalls)) GROUP BY column_name
),
runs AS (
    SELECT *,
        (SELECT count(*) FROM dated WHERE dated.run_year = cursors.run_year AND recall_number IS NULL) AS quarantined,
        (SELECT count(recall_number) FROM dated WHERE dated.run_year = cursors.run_year) AS keyed,
        (SELECT count(*) FROM loaded WHERE loaded.run_year = cursors.run_year) AS loads,
        (SELECT count(DISTINCT recall_number) FROM loaded WHERE loaded.run_year = cursors.run_year) AS keys,
        (SELECT count(*) FROM new_keys WHERE new_keys.run_year = cursors.run_year) AS rows_added,
        (SELECT count(*) FROM new_columns WHERE new_columns.run_year = cursors.run_year) AS columns_added
    FROM cursors
)
SELECT run_year::INT AS run_year, bad_pages, quarantined, loads AS loaded, keyed - loads AS skipped, rows_added,
    keys - rows_added AS rows_replaced, columns_added,
    ((SELECT count(*) FROM recalls) + sum(rows_added) OVER (ORDER BY run_year))::BIGINT AS table_rows,
    (sum(loads) OVER (ORDER BY run_year))::BIGINT AS total_processed, cursor_after
FROM runs
