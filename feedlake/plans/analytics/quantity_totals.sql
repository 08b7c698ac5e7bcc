WITH
${active},
amounts AS (
    SELECT year, lower(nullif(parts.unit, '')) AS unit, try_cast(replace(parts.number, ',', '') AS DOUBLE) AS amount
    FROM (
        SELECT year, regexp_extract(
            product_quantity, '^ *((?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?) *([A-Za-z]+)', ['number', 'unit']
        ) AS parts
        FROM active WHERE year IS NOT NULL
    )
)
SELECT year, coalesce(unit, '(unread)') AS unit, count(*) AS recalls, sum(amount) AS total_amount,
    max(amount) AS largest_amount
FROM amounts
GROUP BY ALL
