WITH RECURSIVE
${cells},
sent AS (SELECT column_name AS field_name, json_type, fetched_at FROM record_cells JOIN answers USING (fetch_id))
SELECT field_name,
    CASE WHEN count(field_rules.field_name) = 0 THEN 'undeclared' WHEN count(json_type) = 0 THEN 'unseen'
         ELSE 'declared' END AS verdict,
    count(json_type) AS records,
    CASE WHEN value_type IN ('string', 'array') THEN count(*) FILTER (json_type NOT IN ('null', value_type)) END
        AS wrong_shape,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM sent FULL JOIN field_rules USING (field_name)
GROUP BY field_name, value_type
