SELECT * FROM recalls WHERE report_date IS NOT NULL
