"""Operational jobs: per-run merges into a stored warehouse, extracts and recovery."""
