"""Structured Streaming jobs: posting, loading and running totals over arriving data."""
