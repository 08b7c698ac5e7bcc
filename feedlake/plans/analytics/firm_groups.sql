WITH RECURSIVE
used AS (
    SELECT recalling_firm AS member, postal_code,
        array_to_string(regexp_extract_all(lower(recalling_firm), '[\p{L}\p{N}]+'), ' ') AS plain,
        array_to_string(regexp_extract_all(lower(address_1), '[\p{L}\p{N}]+'), ' ') AS street
    FROM recalls WHERE NOT _deleted AND plain != ''
),
links AS (
    SELECT member, [plain] AS link FROM used
    UNION ALL
    SELECT member, [street, left(postal_code, 5)] FROM used
    WHERE regexp_matches(street, '^[0-9]') AND regexp_matches(postal_code, '^[0-9]{5}')
),
${roots}
SELECT member AS recalling_firm, count(*) AS recalls, root AS group_name, count(*) OVER whole AS group_names,
    (sum(count(*)) OVER whole)::BIGINT AS group_recalls
FROM used JOIN roots USING (member)
GROUP BY member, root
WINDOW whole AS (PARTITION BY root)
