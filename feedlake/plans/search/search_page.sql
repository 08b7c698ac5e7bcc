WITH matches AS (
    SELECT row_number() OVER (ORDER BY recall_number) - 1 AS result_offset, count(*) OVER () AS total, recall_number,
        report_date
    FROM recalls
    WHERE NOT _deleted AND list_contains(regexp_extract_all(lower(distribution_pattern), '[\p{L}\p{N}]+'), 'nationwide')
),
granted (request, page_skip, page_limit) AS (VALUES (1, 0, 5), (2, 0, 1), (3, 20, 1000))
SELECT request, result_offset, page_skip, page_limit, total, recall_number, report_date
FROM granted JOIN matches ON result_offset >= page_skip AND result_offset < page_skip + page_limit
