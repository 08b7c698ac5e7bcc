${deliveries},
-- Each keyed delivery with its fields and those of the version before it.
versions AS (
    SELECT *, lag(fields) OVER (PARTITION BY recall_number ORDER BY received_at NULLS FIRST, delivery_id) AS previous
    FROM (
        SELECT recall_number, delivery_id, received_at, day, reported_on, ${value_fields} AS fields
        FROM deliveries WHERE recall_number IS NOT NULL
        UNION ALL BY NAME
        SELECT recall_number, ${value_fields} AS fields FROM recalls
    )
    QUALIFY delivery_id IS NOT NULL
)
