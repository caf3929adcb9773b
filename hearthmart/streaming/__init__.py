"""Structured Streaming jobs that consume the topic: bronze ingestion and incrementally updated tables."""
