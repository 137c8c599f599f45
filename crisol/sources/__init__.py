"""Readers and writers for Parquet tables, CSV source files, JSON documents and scratch space."""
