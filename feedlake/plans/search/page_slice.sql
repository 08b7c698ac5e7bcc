SELECT recall_number, number // 1000 * 1000 AS page_skip, (number % 1000)::INT AS position,
    (count(*) OVER (PARTITION BY number // 1000))::INT AS page_rows, count(*) OVER () AS total
FROM (SELECT recall_number, row_number() OVER (ORDER BY recall_number) - 1 AS number FROM recalls WHERE NOT _deleted)
