"""Fact, dimension and bridge tables for the dashboard, with stable surrogate keys."""
