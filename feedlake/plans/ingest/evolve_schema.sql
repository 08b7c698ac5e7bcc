WITH RECURSIVE
${cells},
${stored_cells},
sightings AS (
    SELECT column_name, fetched_at, false AS stored, CASE
        WHEN value IS NULL THEN NULL
        WHEN json_type = 'boolean' THEN 'boolean'
        WHEN json_type != 'number' THEN 'string'
        WHEN native_type != 'DOUBLE' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint'
        ELSE 'double' END AS seen
    FROM record_cells JOIN elements USING (fetch_id, position) WHERE recall_number IS NOT NULL
    UNION ALL
    SELECT column_name, NULL, true, column_type FROM table_columns
)
SELECT column_name,
    CASE WHEN count(DISTINCT seen) = 1 THEN min(seen) WHEN bool_and(seen IN ('bigint', 'double')) THEN 'double'
         ELSE 'string' END AS column_type,
    NOT bool_or(stored) AS is_new, count(seen) FILTER (NOT stored) AS filled, min(fetched_at) AS first_seen_at
FROM sightings
GROUP BY column_name
