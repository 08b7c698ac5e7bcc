WITH
${deliveries}
SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS deliveries,
    count(*) FILTER (recall_number IS NULL) AS keyless,
    count(*) FILTER (status NOT IN ('Pending', 'On-Going', 'Completed', 'Terminated')) AS bad_status,
    count(*) FILTER (reported_on IS NULL) AS undated, max(reported_on) AS latest_report
FROM deliveries
GROUP BY ALL
