"""Serving layer over the Gold tables: the market dashboard and the analytics tools."""
