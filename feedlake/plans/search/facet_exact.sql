WITH
${stored_cells}
SELECT field_name, value AS term, count(*) AS recalls,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, value) AS rank
FROM field_rules JOIN text_cells ON column_name = field_name
WHERE is_exact AND NOT is_deleted AND field_name != 'recall_number' AND NOT starts_with(field_name, 'openfda_')
GROUP BY field_name, value
