"""A Spark lakehouse that turns crawled job postings and a message log into job market data marts and analytics."""

__version__ = "0.1.0"
