WITH
target AS (SELECT *, NULL::TIMESTAMPTZ AS received_at FROM recalls),
${updated}
SELECT * EXCLUDE (received_at, updated_at) FROM updated
