WITH
${stored_cells}
SELECT column_name, count(*) FILTER (starts_with(value, '[')) AS list_like,
    count(*) FILTER (starts_with(value, '{')) AS object_like, count(*) FILTER (json_valid(value)) AS valid_json,
    min(recall_number) FILTER (NOT json_valid(value)) AS broken_recall,
    arg_min(left(value, 100) || '...', recall_number) FILTER (NOT json_valid(value)) AS broken_example
FROM text_cells WHERE left(value, 1) IN ('[', '{')
GROUP BY column_name
