WITH
${active},
used AS (
    SELECT classification, date_trunc('week', reported_on)::DATE AS week_start, recall_number
    FROM active WHERE classification IN ('Class I', 'Class II', 'Class III') AND reported_on IS NOT NULL
),
calendar AS (
    SELECT unnest(['Class I', 'Class II', 'Class III']) AS classification, week::DATE AS week_start
    FROM (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS week FROM used)
)
SELECT classification, week_start, count(recall_number) AS recalls,
    avg(count(recall_number)) OVER (by_week ROWS 12 PRECEDING) AS mean_13_weeks,
    lag(count(recall_number), 52) OVER by_week AS recalls_year_before
FROM calendar LEFT JOIN used USING (classification, week_start)
GROUP BY classification, week_start
WINDOW by_week AS (PARTITION BY classification ORDER BY week_start)
