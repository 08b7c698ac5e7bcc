WITH
${active}
SELECT recall_number, recalling_firm, report_date,
    coalesce(contains(' ' || array_to_string(regexp_extract_all(lower(classification), '[\p{L}\p{N}]+'), ' ') || ' ',
                      ' class i '), false) AS class_one,
    coalesce(list_contains(regexp_extract_all(lower(distribution_pattern), '[\p{L}\p{N}]+'), 'nationwide'), false)
        AS nationwide
FROM active
WHERE reported_on BETWEEN DATE '2004-01-01' AND DATE '2013-12-31'
    AND list_has_any(regexp_extract_all(lower(reason_for_recall), '[\p{L}\p{N}]+'), ['listeria', 'salmonella'])
    AND (class_one OR nationwide)
