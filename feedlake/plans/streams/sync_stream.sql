WITH RECURSIVE
${cells},
loaded AS (SELECT * FROM elements WHERE recall_number IS NOT NULL),
${synced}
SELECT * FROM merged
