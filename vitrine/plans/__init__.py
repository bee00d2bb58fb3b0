"""Model dependency graph and build orchestration."""
