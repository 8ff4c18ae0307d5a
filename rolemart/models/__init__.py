"""Spark ML models for imputing missing posting attributes and clustering postings."""
