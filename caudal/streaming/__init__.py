"""Structured Streaming jobs: continuous bronze loads, running totals, streaming merge."""
