WITH
${pages},
covered AS (SELECT DISTINCT run_id, page_skip + position AS place FROM elements),
-- The first missing offset is 0 or follows a covered one.
gaps AS (
    (SELECT run_id, 0 AS place FROM sync_runs UNION SELECT run_id, place + 1 FROM covered WHERE place >= 0)
    EXCEPT SELECT run_id, place FROM covered
),
runs AS (
    SELECT run_id, CASE WHEN announced >= 0 THEN announced END AS announced
    FROM sync_runs LEFT JOIN (SELECT * FROM answers WHERE is_page) USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT *, coalesce(missing = 0, false) AS complete
FROM (
    SELECT run_id, announced,
        (SELECT count(*) FROM covered WHERE run_id = runs.run_id) AS received,
        (SELECT count(DISTINCT recall_number) FROM elements WHERE run_id = runs.run_id) AS distinct_keys,
        announced - (SELECT count(*) FROM covered WHERE run_id = runs.run_id AND place >= 0 AND place < announced)
            AS missing,
        (SELECT min(place) FROM gaps WHERE run_id = runs.run_id AND place < announced) AS first_missing
    FROM runs
)
