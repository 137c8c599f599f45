"""Structured Streaming jobs whose results are independent of batching and arrival order."""
