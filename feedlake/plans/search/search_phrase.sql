WITH
${stored_cells},
phrases (phrase, field_name) AS (
    VALUES ('Class I', 'classification'), ('Class III', 'classification'), ('undeclared milk', 'reason_for_recall')
)
SELECT phrase, recall_number, field_name, value
FROM phrases JOIN text_cells ON column_name = field_name
WHERE NOT is_deleted AND contains(
    ' ' || array_to_string(regexp_extract_all(lower(value), '[\p{L}\p{N}]+'), ' ') || ' ', ' ' || lower(phrase) || ' ')
