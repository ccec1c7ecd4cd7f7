"""Column functions: pure expressions over one row, all built from Spark's own functions."""
