"""Structured Streaming entry points: landed batches and files merged as they arrive."""
