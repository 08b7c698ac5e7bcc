WITH
${active},
used AS (
    SELECT *, count(*) OVER (PARTITION BY event_id, recalling_firm) AS firm_rows
    FROM active WHERE regexp_full_match(event_id, '[0-9]+')
)
SELECT event_id, count(*) AS recalls,
    any_value(recalling_firm ORDER BY firm_rows DESC, recalling_firm) AS recalling_firm,
    min(classification) FILTER (classification IN ('Class I', 'Class II', 'Class III')) AS gravest_class,
    min(initiated_on) AS initiated, min(reported_on) AS first_reported, max(reported_on) AS last_reported,
    count(*) FILTER (status IS DISTINCT FROM 'Terminated') AS not_terminated
FROM used
GROUP BY event_id
