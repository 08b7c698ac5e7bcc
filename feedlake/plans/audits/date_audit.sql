WITH
${active}
SELECT recall_number, field_name, CASE
        WHEN value != '' AND day IS NULL THEN 'invalid'
        WHEN day IS NULL AND required THEN 'missing'
        WHEN day < initiated_on THEN 'before_initiation' END AS problem,
    value, CASE WHEN day < initiated_on THEN (initiated_on - day)::INT END AS days_early
FROM (
    SELECT recall_number, initiated_on,
        unnest(['recall_initiation_date', 'center_classification_date', 'report_date', 'termination_date'])
            AS field_name,
        unnest([recall_initiation_date, center_classification_date, report_date, termination_date]) AS value,
        unnest([initiated_on, classified_on, reported_on, terminated_on]) AS day,
        unnest([true, false, true, status = 'Terminated']) AS required
    FROM active
)
WHERE problem IS NOT NULL
