WITH
${newest_recalls}
SELECT * FROM recent_records ORDER BY position
