"""Batch jobs that read and write lakehouse tables."""
