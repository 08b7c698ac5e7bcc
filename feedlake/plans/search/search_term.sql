SELECT recall_number, recalling_firm, classification, report_date, distribution_pattern
FROM recalls
WHERE NOT _deleted AND list_contains(regexp_extract_all(lower(distribution_pattern), '[\p{L}\p{N}]+'), 'nationwide')
