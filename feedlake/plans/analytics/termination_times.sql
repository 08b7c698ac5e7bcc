WITH
${active}
SELECT classification, year(initiated_on)::INT AS year, count(*) AS recalls, count(days) AS terminated,
    avg(days) AS mean_days,
    list_sort(list(days), 'ASC', 'NULLS LAST')[(count(days) + 1) // 2] AS median_days,
    list_sort(list(days), 'ASC', 'NULLS LAST')[(9 * count(days) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (SELECT *,
    CASE WHEN terminated_on >= initiated_on THEN (terminated_on - initiated_on)::INT END AS days FROM active)
WHERE classification IS NOT NULL AND initiated_on IS NOT NULL
GROUP BY classification, year(initiated_on)
