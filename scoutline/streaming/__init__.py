"""Structured Streaming ingestion of round files and market snapshots."""
