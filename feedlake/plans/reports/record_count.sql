SELECT count(*) AS count FROM recalls
