"""Ingestion of source files into the raw layer, and load monitoring."""
