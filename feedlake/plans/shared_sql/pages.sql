-- Every request with `envelope`, its body if that is an answer, and `items`, the elements if it is a page.
responses AS (
    SELECT *,
        CASE WHEN json_type(envelope, '$.results') = 'ARRAY' THEN json_extract(envelope, '$.results[*]') END AS items,
        CASE WHEN json_type(envelope, '$.meta.results.total') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(envelope, '$.meta.results.total') AS BIGINT) END AS announced
    FROM (
        SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS envelope
        FROM feed_pages
    )
),
elements AS (
    SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{8}') AND report_date >= '0001'
             THEN try_strptime(report_date, '%Y%m%d')::DATE END AS reported_on
    FROM (
        SELECT *,
            CASE WHEN json_type(element, '$.recall_number') = 'VARCHAR'
                 THEN json_extract_string(element, '$.recall_number') END AS recall_number,
            CASE WHEN json_type(element, '$.report_date') = 'VARCHAR'
                 THEN json_extract_string(element, '$.report_date') END AS report_date
        FROM (
            SELECT fetch_id, run_id, page_skip, fetched_at,
                (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS element
            FROM responses
        )
    )
),
answers AS (
    SELECT responses.* EXCLUDE (body, envelope, items), items IS NOT NULL AS is_page,
        coalesce(len(items), 0)::INT AS records, coalesce(loaded, 0)::INT AS loaded, latest
    FROM responses LEFT JOIN (
        SELECT fetch_id, count(*) AS loaded, max(reported_on) AS latest
        FROM elements WHERE recall_number IS NOT NULL GROUP BY fetch_id
    ) USING (fetch_id)
    WHERE envelope IS NOT NULL
),
last_pages AS (
    SELECT * FROM answers WHERE is_page
    QUALIFY row_number() OVER (PARTITION BY run_id, page_skip ORDER BY fetch_id DESC) = 1
)
