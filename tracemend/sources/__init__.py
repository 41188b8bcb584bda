"""Data sources and sinks: archives, topics, captured command outputs and Parquet tables."""
