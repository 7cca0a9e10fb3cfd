"""A service-request warehouse on Spark: ingest, star schema, status history, tests and reports."""

__version__ = "0.1.0"
