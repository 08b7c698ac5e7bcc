SELECT classification, count(*) AS count FROM recalls GROUP BY ALL HAVING classification IS NOT NULL
ORDER BY 2 DESC, 1
