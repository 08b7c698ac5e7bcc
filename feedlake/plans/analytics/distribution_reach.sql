WITH
${active}
SELECT state AS origin, CASE WHEN lower(token) = 'nationwide' THEN 'nationwide' ELSE token END AS destination,
    count(DISTINCT recall_number) AS recalls,
        count(DISTINCT recall_number) FILTER (classification = 'Class I') AS class_one
FROM (SELECT *, unnest(regexp_extract_all(distribution_pattern, '[\p{L}\p{N}]+')) AS token FROM active)
WHERE state IS NOT NULL
    AND (lower(token) = 'nationwide' OR token IN (SELECT state FROM active WHERE regexp_full_match(state, '[A-Z]{2}')))
GROUP BY ALL
