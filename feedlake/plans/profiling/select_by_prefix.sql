SELECT recall_number, COLUMNS('^openfda_') FROM recalls
