"""Data sources and sinks: table definitions, the warehouse, the message log and scratch storage."""
