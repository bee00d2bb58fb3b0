"""Structured Streaming jobs that process incoming Parquet deliveries exactly once across restarts."""
