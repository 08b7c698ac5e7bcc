WITH RECURSIVE
${cells},
loaded AS (SELECT * FROM elements WHERE recall_number IS NOT NULL AND report_date >= '20210630'),
${synced}
SELECT * FROM merged
