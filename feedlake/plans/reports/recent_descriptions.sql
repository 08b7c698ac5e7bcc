WITH
${newest_recalls}
SELECT * FROM recent_descriptions ORDER BY position
