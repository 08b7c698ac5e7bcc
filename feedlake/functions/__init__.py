"""Column expressions for dates, words and JSON text, all made of built-in functions."""
