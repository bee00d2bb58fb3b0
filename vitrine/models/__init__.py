"""Staging, intermediate and mart models. Each is a function that takes DataFrames and returns a DataFrame."""
