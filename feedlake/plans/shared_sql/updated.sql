-- The rows of `target` after the updates that are not older than their `received_at`, if they have one.
target_cells AS (
    SELECT * FROM (SELECT * EXCLUDE (_synced_at, _deleted) FROM target)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (recall_number, received_at))))
),
last_updates AS (
    SELECT recall_number, field_name, issued_at, new_value
    FROM recall_updates JOIN target_cells USING (recall_number, field_name)
    WHERE received_at IS NULL OR issued_at >= received_at
    QUALIFY row_number() OVER (PARTITION BY recall_number, field_name ORDER BY issued_at DESC, update_id DESC) = 1
),
updated AS (
    SELECT recall_number, ${text_columns},
        coalesce(updated_at, _synced_at) AS _synced_at, _deleted, received_at, updated_at
    FROM target JOIN (
        SELECT recall_number, max(issued_at) AS updated_at,
            map_from_entries(list((field_name, CASE WHEN issued_at IS NULL THEN value ELSE new_value END))) AS cells
        FROM target_cells LEFT JOIN last_updates USING (recall_number, field_name)
        GROUP BY recall_number
    ) USING (recall_number)
)
