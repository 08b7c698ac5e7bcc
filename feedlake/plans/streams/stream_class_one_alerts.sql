SELECT recall_number, delivery_id, received_at, recalling_firm, reason_for_recall,
    recall_number IN (SELECT recall_number FROM recalls) AS was_stored
FROM recall_feed
WHERE recall_number IS NOT NULL AND classification = 'Class I'
    AND recall_number NOT IN (SELECT recall_number FROM recalls WHERE classification = 'Class I')
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY received_at, delivery_id) = 1
