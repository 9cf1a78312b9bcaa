"""Column expressions for text, JSON and coordinates, using only Spark built-in functions."""
