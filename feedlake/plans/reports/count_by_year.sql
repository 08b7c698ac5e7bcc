SELECT left(report_date, 4) AS year, count(*) AS count FROM recalls GROUP BY year HAVING year IS NOT NULL
ORDER BY 1 DESC
