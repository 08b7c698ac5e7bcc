WITH RECURSIVE
${cells},
loaded AS (SELECT * FROM elements WHERE recall_number IS NOT NULL),
${synced},
counts AS (
    SELECT dimension, value, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
    FROM (
        UNPIVOT (
            SELECT *, left(report_date, 4) AS year
            FROM (SELECT *, false AS is_after FROM recalls UNION ALL BY NAME SELECT *, true AS is_after FROM merged)
        ) ON classification, status, state, product_type, voluntary_mandated, year INTO NAME dimension VALUE value
    )
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY rows_after DESC, value))::INT AS rank_after FROM counts
