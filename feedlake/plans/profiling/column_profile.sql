WITH
${stored_cells}
SELECT column_name, ordinal, column_type, (SELECT count(*) FROM recalls) AS total_rows, count(value) AS non_null,
    CASE WHEN column_type = 'string' THEN count(*) FILTER (is_blank) END AS blank,
    CASE WHEN column_type = 'string' THEN count(*) FILTER (value = 'N/A') END AS not_applicable,
    CASE WHEN column_type = 'string' THEN max(length(value))::INT END AS max_length
FROM table_columns LEFT JOIN stored_cells USING (column_name, ordinal, column_type)
GROUP BY column_name, ordinal, column_type
