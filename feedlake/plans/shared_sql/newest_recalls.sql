recent_records AS (
    SELECT (row_number() OVER (ORDER BY report_date DESC, recall_number))::INT AS position, recall_number,
        recalling_firm, left(product_description, 50) || '...' AS product_description, report_date, classification
    FROM recalls WHERE report_date IS NOT NULL
    QUALIFY position <= 5
),
recent_descriptions AS (
    SELECT (row_number() OVER (ORDER BY report_date DESC NULLS LAST, recall_number))::INT AS position, recall_number,
        left(product_description, 100) || '...' AS product_description, classification,
        left(reason_for_recall, 100) || '...' AS reason_for_recall
    FROM recalls WHERE product_description IS NOT NULL
    QUALIFY position <= 3
)
