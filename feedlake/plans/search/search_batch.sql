WITH
${search_matches},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY recall_number) - 1 AS result_offset FROM matches
)
SELECT s.request_id, coalesce(result_offset, -1) AS result_offset,
    (SELECT count(*) FROM matches WHERE matches.request_id = s.request_id) AS total, recall_number
FROM search_requests s
LEFT JOIN numbered ON numbered.request_id = s.request_id AND result_offset >= greatest(page_skip, 0)
    AND result_offset - greatest(page_skip, 0) < least(coalesce(page_limit, 1), 1000)
