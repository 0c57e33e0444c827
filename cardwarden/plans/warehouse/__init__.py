"""Warehouse loading: facts, dimension histories, watermarks and the daily run."""
