"""Column expressions. All use only Spark's built-in functions and return null for null input."""
