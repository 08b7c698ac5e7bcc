WITH RECURSIVE
used AS (
    SELECT event_id AS member,
        list_filter(regexp_extract_all(product_description, '[0-9]+'), lambda digits: length(digits) = 12) AS codes
    FROM recalls WHERE NOT _deleted AND regexp_full_match(event_id, '[0-9]+')
),
links AS (SELECT member, unnest(codes) AS link FROM used),
${roots}
SELECT member AS event_id, list_unique(flatten(list(codes)))::BIGINT AS barcodes, coalesce(root, member) AS cluster_id,
    count(*) OVER whole AS cluster_events, (sum(count(*)) OVER whole)::BIGINT AS cluster_recalls
FROM used LEFT JOIN roots USING (member)
GROUP BY member, root
WINDOW whole AS (PARTITION BY coalesce(root, member))
