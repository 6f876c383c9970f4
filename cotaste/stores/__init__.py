"""Persistent tables updated incrementally from batches and streams, with exactly-once semantics."""
