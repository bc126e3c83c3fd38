"""Data sources and sinks: input files, the event store and result tables."""
