"""Parquet table sinks with exactly-once micro-batch writes."""
