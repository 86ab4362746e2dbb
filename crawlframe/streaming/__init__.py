"""Structured Streaming versions of the ingest jobs, resumable from their checkpoints."""
