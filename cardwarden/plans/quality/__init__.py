"""Data quality checks: batch reconciliation, referential integrity and watermark gaps."""
