WITH
${flat_feed}
SELECT * FROM flat_feed
