"""Data quality check definitions, the jobs that run them, and audits for diagnosing failures."""
