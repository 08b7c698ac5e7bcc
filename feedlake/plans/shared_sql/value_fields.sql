struct_pack(
    event_id, status, classification, product_type, recalling_firm, address_1, address_2, city, state, postal_code,
    country, voluntary_mandated, initial_firm_notification, distribution_pattern, product_description,
    product_quantity, product_code, reason_for_recall, code_info, more_code_info, recall_initiation_date,
    center_classification_date, report_date, termination_date
)
