"""Column expressions based on Spark's built-in functions, for both batch and streaming queries."""
