${stored_cells},
-- Every saved search compared with every cell of its field.
matches AS (
    SELECT request_id, count_field, recall_number
    FROM search_requests JOIN text_cells ON column_name = field_name
    WHERE NOT is_deleted AND ${search_holds}
)
