"""Column builders: native Spark expressions reused across jobs."""
