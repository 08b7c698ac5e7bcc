-- Each delivery once, with its UTC day and its valid report date.
deliveries AS (
    SELECT DISTINCT ON (delivery_id) *,
        make_timestamp(epoch_us(received_at))::DATE AS day,
        CASE WHEN regexp_full_match(report_date, '[0-9]{8}') AND report_date >= '0001'
             THEN try_strptime(report_date, '%Y%m%d')::DATE END AS reported_on
    FROM recall_feed
),
newest_deliveries AS (
    SELECT * FROM deliveries
    WHERE recall_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY received_at DESC, delivery_id DESC) = 1
)
