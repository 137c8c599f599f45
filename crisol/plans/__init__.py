"""Batch jobs that read a stored table, apply operators and publish the result."""
