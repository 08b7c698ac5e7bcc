WITH
${deliveries},
periods AS (
    SELECT recall_number, status, classification, min(number) AS first_number, min(received_at) AS valid_from,
        count(*) AS deliveries
    FROM (
        SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY received_at, delivery_id) AS number,
            row_number() OVER (PARTITION BY recall_number, status, classification ORDER BY received_at, delivery_id)
                AS number_among_alike
        FROM deliveries WHERE recall_number IS NOT NULL
    )
    GROUP BY recall_number, status, classification, number - number_among_alike
)
SELECT recall_number, (row_number() OVER in_order)::INT AS version, status, classification, valid_from,
    lead(valid_from) OVER in_order AS valid_to, deliveries
FROM periods
WINDOW in_order AS (PARTITION BY recall_number ORDER BY first_number)
