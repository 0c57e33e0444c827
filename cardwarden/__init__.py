"""Incremental warehouse loading and card-fraud reporting on Apache Spark."""

__version__ = "0.1.0"
