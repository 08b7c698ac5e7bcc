SELECT delivery_id, recall_number, received_at AS _synced_at, false AS _deleted FROM recall_feed
