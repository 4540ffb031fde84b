"""Column expressions for text, parsing, dates and money, using only Spark built-in functions."""
