"""Maintain, validate and query the SCD Type 2 history of request statuses."""

HISTORY_TABLE = "status_history"

# The natural key of a version. Stored rows with the same key are duplicates.
VERSION_KEY = ("unique_key", "valid_from")
