WITH
${upserted}
SELECT * EXCLUDE (delivery_id, received_at) FROM upserted
