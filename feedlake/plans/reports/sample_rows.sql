SELECT * FROM recalls ORDER BY recall_number LIMIT 3
