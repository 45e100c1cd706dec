"""Column expressions composed of built-in Spark functions, for batch and streaming queries."""
