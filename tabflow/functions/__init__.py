"""Column expressions and small numeric kernels that run inside Spark tasks."""
