"""Data sources and sinks: input tables, text formats, published tables and scratch storage."""
