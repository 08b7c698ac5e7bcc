SELECT recall_number, recalling_firm AS firm, product_description AS product, report_date, classification FROM recalls
