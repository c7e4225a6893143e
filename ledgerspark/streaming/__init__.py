"""Restartable incremental ingestion of the landing feeds with Structured Streaming."""
