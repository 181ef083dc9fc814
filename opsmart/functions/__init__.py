"""Column expressions for business rules that have no direct equivalent among Spark's built-in functions."""
