SELECT * FROM recalls
