cells['event_id'] AS event_id, cells['status'] AS status, cells['classification'] AS classification,
cells['product_type'] AS product_type, cells['recalling_firm'] AS recalling_firm, cells['address_1'] AS address_1,
cells['address_2'] AS address_2, cells['city'] AS city, cells['state'] AS state,
cells['postal_code'] AS postal_code, cells['country'] AS country, cells['voluntary_mandated'] AS voluntary_mandated,
cells['initial_firm_notification'] AS initial_firm_notification,
cells['distribution_pattern'] AS distribution_pattern, cells['product_description'] AS product_description,
cells['product_quantity'] AS product_quantity, cells['product_code'] AS product_code,
cells['reason_for_recall'] AS reason_for_recall, cells['code_info'] AS code_info,
cells['more_code_info'] AS more_code_info, cells['recall_initiation_date'] AS recall_initiation_date,
cells['center_classification_date'] AS center_classification_date, cells['report_date'] AS report_date,
cells['termination_date'] AS termination_date, cells['openfda_application_number'] AS openfda_application_number,
cells['openfda_brand_name'] AS openfda_brand_name, cells['openfda_generic_name'] AS openfda_generic_name,
cells['openfda_is_original_packager'] AS openfda_is_original_packager,
cells['openfda_manufacturer_name'] AS openfda_manufacturer_name, cells['openfda_nui'] AS openfda_nui,
cells['openfda_original_packager_product_ndc'] AS openfda_original_packager_product_ndc,
cells['openfda_package_ndc'] AS openfda_package_ndc, cells['openfda_pharm_class_cs'] AS openfda_pharm_class_cs,
cells['openfda_pharm_class_epc'] AS openfda_pharm_class_epc,
cells['openfda_pharm_class_pe'] AS openfda_pharm_class_pe,
cells['openfda_pharm_class_moa'] AS openfda_pharm_class_moa, cells['openfda_product_ndc'] AS openfda_product_ndc,
cells['openfda_product_type'] AS openfda_product_type, cells['openfda_route'] AS openfda_route,
cells['openfda_rxcui'] AS openfda_rxcui, cells['openfda_spl_id'] AS openfda_spl_id,
cells['openfda_spl_set_id'] AS openfda_spl_set_id, cells['openfda_substance_name'] AS openfda_substance_name,
cells['openfda_unii'] AS openfda_unii, cells['openfda_upc'] AS openfda_upc
