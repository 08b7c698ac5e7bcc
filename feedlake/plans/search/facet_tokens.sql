WITH
${stored_cells}
SELECT column_name AS field_name, term, count(DISTINCT recall_number) AS recalls
FROM (
    SELECT recall_number, column_name, unnest(regexp_extract_all(lower(value), '[\p{L}\p{N}]+')) AS term
    FROM text_cells
    WHERE NOT is_deleted AND column_name IN (
        'voluntary_mandated', 'reason_for_recall', 'product_description', 'distribution_pattern', 'code_info')
)
GROUP BY ALL
