WITH
${active}
SELECT 'report_date' AS field_name, recall_number, report_date AS value, recalling_firm, classification
FROM active WHERE reported_on BETWEEN DATE '2004-01-01' AND DATE '2013-12-31'
UNION ALL
SELECT 'event_id', recall_number, event_id, recalling_firm, classification
FROM active WHERE regexp_full_match(event_id, '[0-9]{1,18}') AND try_cast(event_id AS BIGINT) >= 300150
UNION ALL
SELECT 'state', recall_number, state, recalling_firm, classification FROM active WHERE state BETWEEN 'NC' AND 'NM'
