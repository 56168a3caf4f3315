"""Structured Streaming implementations of ingestion, scoring and training."""
