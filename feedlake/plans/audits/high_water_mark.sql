WITH
${deliveries}
SELECT day AS batch_day, count(*) AS deliveries, count(reported_on) AS dated,
    strftime(max(reported_on), '%Y-%m-%dT00:00:00Z') AS batch_mark,
    strftime(greatest(DATE '2021-06-30', max(max(reported_on)) OVER (ORDER BY day)), '%Y-%m-%dT00:00:00Z')
        AS cursor_after
FROM deliveries
GROUP BY day
