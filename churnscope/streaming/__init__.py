"""Incremental subscriber-state table: batch upserts and a Structured Streaming feed."""
