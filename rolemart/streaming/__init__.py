"""Structured Streaming jobs over the postings topic. They never drop late records or double-count a record."""
