table_columns AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'timestamp' END AS column_type
    FROM (DESCRIBE recalls)
),
-- Every non-null cell of the stored table as text.
stored_cells AS (
    SELECT row_key AS recall_number, is_deleted, column_name, ordinal, column_type, value,
        regexp_full_match(value, '[\p{Z}\t-\r\x{85}]*') AS is_blank
    FROM (
        UNPIVOT (
            SELECT recall_number AS row_key, _deleted AS is_deleted, * REPLACE (
                strftime(make_timestamp(epoch_us(_synced_at)), '%Y-%m-%d %H:%M:%S') AS _synced_at,
                _deleted::VARCHAR AS _deleted)
            FROM recalls
        ) ON COLUMNS(* EXCLUDE (row_key, is_deleted)) INTO NAME column_name VALUE value
    ) JOIN table_columns USING (column_name)
),
text_cells AS (SELECT * FROM stored_cells WHERE column_type = 'string')
