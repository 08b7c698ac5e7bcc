SELECT voluntary_mandated, count(*) AS count FROM recalls GROUP BY ALL HAVING voluntary_mandated IS NOT NULL
ORDER BY 2 DESC, 1
