"""Selvedge: a PySpark lakehouse for fashion collection planning."""

__version__ = "0.1.0"
