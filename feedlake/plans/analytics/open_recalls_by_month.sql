WITH
${active},
used AS (
    SELECT classification, date_trunc('month', initiated_on)::DATE AS opens,
        date_trunc('month', terminated_on)::DATE AS closes, count(*) AS recalls
    FROM active
    WHERE classification IN ('Class I', 'Class II', 'Class III') AND initiated_on IS NOT NULL
        AND (terminated_on IS NULL OR terminated_on >= initiated_on)
    GROUP BY ALL
),
calendar AS (
    SELECT classification,
        unnest(generate_series(min(opens), (SELECT max(greatest(opens, closes)) FROM used), INTERVAL 1 MONTH))::DATE
            AS month
    FROM used GROUP BY classification
)
SELECT classification, month,
    coalesce(sum(recalls) FILTER (opens = month), 0)::BIGINT AS opened,
    coalesce(sum(recalls) FILTER (closes = month), 0)::BIGINT AS closed,
    coalesce(sum(recalls) FILTER (opens <= month AND (closes IS NULL OR closes > month)), 0)::BIGINT AS open_at_end
FROM calendar JOIN used USING (classification)
GROUP BY ALL
