"""A Spark warehouse for a music-streaming service: ingestion, bulk routines, star schema, reports and models."""

__version__ = "0.1.0"
