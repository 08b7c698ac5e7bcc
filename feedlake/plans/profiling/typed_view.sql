WITH typed AS (
    SELECT recall_number,
        CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN try_cast(event_id AS BIGINT) END AS event_id,
        CASE WHEN regexp_full_match(COLUMNS('.*_date$'), '[0-9]{8}') AND COLUMNS('.*_date$') >= '0001'
             THEN try_strptime(COLUMNS('.*_date$'), '%Y%m%d')::DATE END AS "\0"
    FROM recalls
)
SELECT r.* REPLACE (
        t.event_id AS event_id, t.recall_initiation_date AS recall_initiation_date,
        t.center_classification_date AS center_classification_date, t.report_date AS report_date,
        t.termination_date AS termination_date),
    (len(list_filter([r.event_id, r.recall_initiation_date, r.center_classification_date, r.report_date,
                      r.termination_date], lambda cell: cell != ''))
     - list_count([t.recall_initiation_date, t.center_classification_date, t.report_date, t.termination_date])
     - list_count([t.event_id]))::INT AS failed_fields
FROM recalls r JOIN typed t USING (recall_number)
