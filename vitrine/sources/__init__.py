"""Readers for declared Parquet tables, landing files, workbooks and manually maintained lookup files."""
