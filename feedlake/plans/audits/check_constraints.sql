WITH
${deliveries},
nested AS (SELECT delivery_id, openfda.* FROM deliveries),
-- Every field of every delivery as a list of values. The row of nulls names the fields even of an empty feed.
field_values AS (
    SELECT delivery_id, field_name, unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) AS value
    FROM (
        SELECT * FROM (SELECT delivery_id, [COLUMNS(* EXCLUDE (delivery_id, received_at, openfda, day, reported_on))]
                       FROM deliveries)
        JOIN (SELECT delivery_id, COLUMNS('^(?:[^d].*)$') AS "openfda_\0"
              FROM (SELECT * REPLACE ([is_original_packager] AS is_original_packager) FROM nested)) USING (delivery_id)
        UNION ALL BY NAME SELECT NULL::BIGINT AS delivery_id
    ) UNPIVOT INCLUDE NULLS (items FOR field_name IN (COLUMNS(* EXCLUDE (delivery_id))))
),
verdicts AS (
    SELECT *, 'allowed_values' AS rule, NOT list_contains(allowed_values, value) AS violates
    FROM field_rules JOIN field_values USING (field_name) WHERE allowed_values IS NOT NULL
    UNION ALL
    SELECT *, 'pattern', NOT try(regexp_full_match(value, value_pattern))
    FROM field_rules JOIN field_values USING (field_name) WHERE try(regexp_matches('', value_pattern)) IS NOT NULL
)
SELECT field_name, rule, count(DISTINCT delivery_id) FILTER (value IS NOT NULL) AS checked,
    count(DISTINCT delivery_id) FILTER (violates) AS violations, min(value) FILTER (violates) AS example
FROM verdicts
GROUP BY field_name, rule
