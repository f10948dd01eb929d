"""Readers for the stored tables, round CSV files and market snapshots."""
