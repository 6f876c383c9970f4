"""Structured Streaming ingestion into the stores."""
