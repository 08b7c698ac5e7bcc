SELECT status, count(*) AS count FROM recalls GROUP BY ALL HAVING status IS NOT NULL
ORDER BY 2 DESC, 1
