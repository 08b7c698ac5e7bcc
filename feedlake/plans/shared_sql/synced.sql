-- The newest of the `loaded` elements per key, as table rows, and the stored table with them merged in.
synced AS (
    SELECT recall_number, ${text_columns}, fetched_at AS _synced_at, false AS _deleted
    FROM loaded JOIN (
        SELECT fetch_id, position, map_from_entries(list((column_name, value))) AS cells FROM record_cells GROUP BY ALL
    ) USING (fetch_id, position)
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
),
merged AS (
    SELECT * FROM recalls ANTI JOIN synced USING (recall_number)
    UNION ALL BY NAME
    SELECT * FROM synced
)
