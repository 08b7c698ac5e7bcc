-- Every row of the feed with its nested object flattened.
flat_feed AS (
    SELECT * EXCLUDE (openfda, lists),
        lists[1] AS openfda_application_number, lists[2] AS openfda_brand_name, lists[3] AS openfda_generic_name,
        openfda.is_original_packager AS openfda_is_original_packager, lists[4] AS openfda_manufacturer_name,
        lists[5] AS openfda_nui, lists[6] AS openfda_original_packager_product_ndc, lists[7] AS openfda_package_ndc,
        lists[8] AS openfda_pharm_class_cs, lists[9] AS openfda_pharm_class_epc,
        lists[10] AS openfda_pharm_class_pe, lists[11] AS openfda_pharm_class_moa, lists[12] AS openfda_product_ndc,
        lists[13] AS openfda_product_type, lists[14] AS openfda_route, lists[15] AS openfda_rxcui,
        lists[16] AS openfda_spl_id, lists[17] AS openfda_spl_set_id, lists[18] AS openfda_substance_name,
        lists[19] AS openfda_unii, lists[20] AS openfda_upc
    FROM (
        SELECT *, list_transform(list_transform([
            openfda.application_number, openfda.brand_name, openfda.generic_name, openfda.manufacturer_name,
            openfda.nui, openfda.original_packager_product_ndc, openfda.package_ndc, openfda.pharm_class_cs,
            openfda.pharm_class_epc, openfda.pharm_class_pe, openfda.pharm_class_moa, openfda.product_ndc,
            openfda.product_type, openfda.route, openfda.rxcui, openfda.spl_id, openfda.spl_set_id,
            openfda.substance_name, openfda.unii, openfda.upc
        ], lambda items: to_json(items)::VARCHAR), lambda compact: ${stored_list}) AS lists
        FROM recall_feed
    )
)
