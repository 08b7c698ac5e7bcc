${flat_feed},
-- The stored table with each key's newest delivery in place of its row.
upserted AS (
    SELECT * FROM (
        SELECT * FROM recalls
        UNION ALL BY NAME
        SELECT *, received_at AS _synced_at, false AS _deleted FROM flat_feed WHERE recall_number IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1
)
