"""Column functions built from native Spark expressions, for batch and streaming DataFrames."""
