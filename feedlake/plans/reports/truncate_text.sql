SELECT recall_number, left(product_description, 50) || '...' AS product_description,
    left(reason_for_recall, 100) || '...' AS reason_for_recall,
    CASE WHEN length(code_info) > 100 THEN left(code_info, 100) || '...' ELSE code_info END AS code_info
FROM recalls
