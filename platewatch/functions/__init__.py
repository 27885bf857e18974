"""Column-level scalar functions. All are native Spark expressions (no Python UDFs)."""
