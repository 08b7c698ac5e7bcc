SELECT recall_number, report_date, left(report_date, 4) AS year FROM recalls
