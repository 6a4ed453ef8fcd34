"""Data sources and sinks: input tables, text files, scratch storage and persisted results."""
