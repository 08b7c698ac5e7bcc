WITH
versions AS (
    SELECT recall_number, event_id, product_description, true AS is_stored FROM recalls
    UNION ALL
    SELECT DISTINCT ON (delivery_id) recall_number, event_id, product_description, false FROM recall_feed
),
numbers AS (
    SELECT recall_number,
        translate(trim(recall_number, ' ' || chr(9) || chr(10) || chr(13)),
                  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_key,
        count(*) AS versions,
        count(DISTINCT (event_id, product_description))
            FILTER (event_id IS NOT NULL AND product_description IS NOT NULL) AS products,
        bool_or(is_stored) AS is_stored
    FROM versions WHERE recall_number IS NOT NULL GROUP BY recall_number
)
SELECT recall_number, plain_key, versions, products, count(*) OVER (PARTITION BY plain_key) AS spellings, is_stored
FROM numbers
QUALIFY products > 1 OR spellings > 1
