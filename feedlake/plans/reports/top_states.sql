SELECT state, count(*) AS count FROM recalls GROUP BY ALL HAVING state IS NOT NULL
ORDER BY 2 DESC, 1 LIMIT 10
