WITH
${stored_cells}
SELECT recall_number, column_name, ordinal,
    CASE WHEN length(value) > 100 THEN left(value, 100) || '...' ELSE value END AS value,
        length(value)::INT AS full_length
FROM stored_cells WHERE NOT is_blank
