"""Column expressions and helpers that stay inside Spark's generated code."""
