"""Batch jobs that modify persisted tables: loads, counts, replays and maintenance."""
