WITH
${deliveries}
SELECT dimension, value, count(*) AS recalls
FROM (
    UNPIVOT (SELECT *, left(report_date, 4) AS year FROM newest_deliveries)
    ON classification, status, state, product_type, voluntary_mandated, year INTO NAME dimension VALUE value
)
GROUP BY ALL
