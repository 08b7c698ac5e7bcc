SELECT delivery_id, 'openfda_' || member AS field_name, len(items)::INT AS elements, ${stored_list} AS stored
FROM (
    SELECT *, to_json(items)::VARCHAR AS compact
    FROM (
        UNPIVOT (SELECT delivery_id, openfda.* EXCLUDE (is_original_packager) FROM recall_feed)
        ON COLUMNS(* EXCLUDE (delivery_id)) INTO NAME member VALUE items
    )
)
