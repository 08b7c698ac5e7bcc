WITH
${active},
firm_events AS (
    SELECT recalling_firm, event_id, min(initiated_on) AS initiated, count(*) AS recalls
    FROM active WHERE recalling_firm != '' AND regexp_full_match(event_id, '[0-9]+') AND initiated_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER in_order AS event_number,
    (initiated - lag(initiated) OVER in_order)::INT AS days_since_previous,
    count(*) OVER (PARTITION BY recalling_firm ORDER BY initiated
                   RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS events_prior_year
FROM firm_events
WINDOW in_order AS (PARTITION BY recalling_firm ORDER BY initiated, event_id)
