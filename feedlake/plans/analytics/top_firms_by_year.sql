WITH
${active}
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, recalling_firm))::INT AS rank,
    recalling_firm,
    count(*) AS recalls, count(*) FILTER (classification = 'Class I') AS class_one,
    count(DISTINCT event_id) FILTER (regexp_full_match(event_id, '[0-9]+')) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM active WHERE year IS NOT NULL AND recalling_firm IS NOT NULL
GROUP BY year, recalling_firm
QUALIFY rank <= 10
