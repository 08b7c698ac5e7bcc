WITH
${stored_cells},
${newest_recalls}
SELECT section, position::INT AS position, label, n, recall_number, detail, report_date, classification
FROM (
    SELECT 'records' AS section, 1 AS position, count(*) AS n FROM recalls
    UNION ALL BY NAME
    SELECT 'columns' AS section, ordinal AS position, column_name AS label, count(*) OVER () AS n
    FROM table_columns QUALIFY position <= 20
    UNION ALL BY NAME
    SELECT 'nested_columns' AS section, row_number() OVER (ORDER BY ordinal) AS position, column_name AS label,
        count(*) OVER () AS n
    FROM table_columns WHERE starts_with(column_name, 'openfda_') QUALIFY position <= 10
    UNION ALL BY NAME
    SELECT column_name AS section,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position,
        value AS label, count(*) AS n
    FROM text_cells WHERE column_name IN ('classification', 'status') GROUP BY column_name, value
    UNION ALL BY NAME
    SELECT 'sample' AS section, row_number() OVER (ORDER BY recall_number, ordinal) AS position, column_name AS label,
        recall_number, CASE WHEN length(value) > 100 THEN left(value, 100) || '...' ELSE value END AS detail
    FROM text_cells WHERE NOT is_blank AND recall_number IN (SELECT recall_number FROM recalls ORDER BY 1 LIMIT 3)
    UNION ALL BY NAME
    SELECT 'recent' AS section, position, recalling_firm AS label, recall_number, product_description AS detail,
        report_date, classification
    FROM recent_records
)
