"""Structured Streaming jobs that keep silver and gold current from bronze."""
