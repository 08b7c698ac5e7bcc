SELECT product_type, count(*) AS count FROM recalls GROUP BY ALL HAVING product_type IS NOT NULL
ORDER BY 2 DESC, 1
