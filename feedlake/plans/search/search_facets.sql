WITH
${search_matches}
SELECT request_id, value, count(*) AS recalls,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, value) AS rank
FROM matches JOIN text_cells ON text_cells.recall_number = matches.recall_number AND column_name = count_field
GROUP BY request_id, value
