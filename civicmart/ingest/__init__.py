"""Ingest records into the raw log and audit the loads."""

RAW_TABLE = "raw_requests"
