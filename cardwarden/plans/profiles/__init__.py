"""Transaction profiling: approximate aggregates and machine learning models."""
