WITH
${stored_cells},
${newest_recalls}
SELECT section, position::INT AS position, label, n, detail, classification, reason
FROM (
    SELECT 'columns' AS section, ordinal AS position, column_name AS label, column_type AS detail FROM table_columns
    UNION ALL BY NAME
    SELECT column_name AS section,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position,
        value AS label, count(*) AS n
    FROM text_cells WHERE column_name IN ('state', 'product_type', 'voluntary_mandated') GROUP BY column_name, value
    QUALIFY section != 'state' OR position <= 10
    UNION ALL BY NAME
    SELECT 'year' AS section, row_number() OVER (ORDER BY label DESC) AS position, label, count(*) AS n
    FROM (SELECT left(value, 4) AS label FROM text_cells WHERE column_name = 'report_date') GROUP BY label
    UNION ALL BY NAME
    SELECT 'descriptions' AS section, position, recall_number AS label, product_description AS detail, classification,
        reason_for_recall AS reason
    FROM recent_descriptions
    UNION ALL BY NAME
    SELECT 'nested' AS section, row_number() OVER (ORDER BY ordinal) AS position, column_name AS label, count(*) AS n,
        left(min(value), 100) || '...' AS detail
    FROM text_cells WHERE left(value, 1) IN ('[', '{') GROUP BY ordinal, column_name
)
