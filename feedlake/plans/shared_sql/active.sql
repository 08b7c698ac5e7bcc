-- The recalls that are not deleted, with their valid dates.
active AS (
    SELECT *,
        left(report_date, 4) AS year,
        CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') AND recall_initiation_date >= '0001'
             THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS initiated_on,
        CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') AND center_classification_date >= '0001'
             THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END AS classified_on,
        CASE WHEN regexp_full_match(report_date, '[0-9]{8}') AND report_date >= '0001'
             THEN try_strptime(report_date, '%Y%m%d')::DATE END AS reported_on,
        CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') AND termination_date >= '0001'
             THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS terminated_on
    FROM recalls
    WHERE NOT _deleted
)
