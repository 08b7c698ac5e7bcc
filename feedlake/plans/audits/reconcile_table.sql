WITH
${deliveries},
compared AS (
    SELECT *, list_sort(list_filter(json_keys(stored), lambda name:
        json_extract_string(stored, name) IS DISTINCT FROM json_extract_string(fed, name))) AS differing
    FROM (SELECT recall_number, _synced_at AS stored_at, to_json(${value_fields}) AS stored FROM recalls)
    FULL JOIN (SELECT recall_number, received_at, to_json(${value_fields}) AS fed FROM newest_deliveries)
    USING (recall_number)
)
SELECT recall_number,
    CASE WHEN fed IS NULL THEN 'only_stored' WHEN stored IS NULL THEN 'only_feed' WHEN len(differing) = 0 THEN 'same'
         ELSE 'different' END AS verdict,
    CASE WHEN verdict = 'different' THEN array_to_string(differing, ',') END AS differing_fields, stored_at, received_at
FROM compared
