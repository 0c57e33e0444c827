"""Structured Streaming versions of the loads and rules.

Transactions can arrive days late and must still be processed, so a watermark could never safely
evict state. The jobs instead persist their state in tables partitioned by event date, and each
micro-batch reads and rewrites only the affected partitions.
"""
