"""Incremental batch merges and change tracking across loads."""
