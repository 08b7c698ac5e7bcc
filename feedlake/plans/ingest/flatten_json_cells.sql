WITH RECURSIVE
${cells}
SELECT fetch_id, position, column_name, json_type, value FROM record_cells
