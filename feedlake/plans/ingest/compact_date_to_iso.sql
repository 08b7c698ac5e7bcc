WITH
${deliveries}
SELECT delivery_id, recall_feed.report_date, strftime(reported_on, '%Y-%m-%dT00:00:00Z') AS report_date_iso
FROM recall_feed JOIN deliveries USING (delivery_id)
