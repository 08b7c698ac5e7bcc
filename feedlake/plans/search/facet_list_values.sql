WITH
${stored_cells}
SELECT column_name AS field_name, json_extract_string(element, '$') AS term, count(DISTINCT recall_number) AS recalls,
    count(DISTINCT recall_number) FILTER (classification = 'Class I') AS class_one
FROM (
    SELECT recall_number, column_name, unnest(json_extract(try_cast(value AS JSON), '$[*]')) AS element
    FROM text_cells
    WHERE NOT is_deleted AND starts_with(column_name, 'openfda_') AND column_name != 'openfda_is_original_packager'
) JOIN recalls USING (recall_number)
WHERE json_type(element) = 'VARCHAR'
GROUP BY ALL
