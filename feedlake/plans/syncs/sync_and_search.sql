WITH RECURSIVE
${cells},
loaded AS (SELECT * FROM elements WHERE recall_number IS NOT NULL),
${synced},
both_cells AS (
    UNPIVOT (
        SELECT recall_number AS row_key, * EXCLUDE (_synced_at, _deleted)
        FROM (SELECT *, false AS is_after FROM recalls UNION ALL BY NAME SELECT *, true AS is_after FROM merged)
        WHERE NOT _deleted
    ) ON COLUMNS(* EXCLUDE (row_key, is_after)) INTO NAME column_name VALUE value
),
matches AS (
    SELECT request_id, count_field, row_key, is_after, count(*) OVER (PARTITION BY request_id, row_key) = 1 AS changed
    FROM search_requests JOIN both_cells ON column_name = field_name
    WHERE ${search_holds}
),
facets AS (
    SELECT request_id, value AS top_value, count(*) AS top_recalls,
        count(*) OVER (PARTITION BY request_id) AS facet_values
    FROM matches JOIN (SELECT *, column_name AS count_field FROM both_cells) USING (row_key, is_after, count_field)
    WHERE is_after GROUP BY request_id, value
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, value) = 1
)
SELECT request_id, count(*) FILTER (NOT is_after) AS matches_before, count(*) FILTER (is_after) AS matches_after,
    count(*) FILTER (changed AND is_after) AS gained, count(*) FILTER (changed AND NOT is_after) AS lost,
    coalesce(facet_values, 0) AS facet_values, top_value, coalesce(top_recalls, 0) AS top_recalls
FROM search_requests LEFT JOIN matches USING (request_id) LEFT JOIN facets USING (request_id)
GROUP BY ALL
