"""Readers and writers: Parquet deliveries, file drops, databases, stored tables and exports."""
