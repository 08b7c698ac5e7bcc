WITH
${active}
SELECT coalesce(nullif(concat_ws(',',
        CASE grouping(year) WHEN 0 THEN 'year' END, CASE grouping(state) WHEN 0 THEN 'state' END,
        CASE grouping(classification) WHEN 0 THEN 'classification' END, CASE grouping(status) WHEN 0 THEN 'status' END
    ), ''), 'all') AS grouped_by,
    year, state, classification, status, count(*) AS recalls, count(DISTINCT recalling_firm) AS firms
FROM active
GROUP BY CUBE (year, state, classification, status)
HAVING (grouping(year) = 1 OR year IS NOT NULL) AND (grouping(state) = 1 OR state IS NOT NULL)
    AND (grouping(classification) = 1 OR classification IS NOT NULL) AND (grouping(status) = 1 OR status IS NOT NULL)
