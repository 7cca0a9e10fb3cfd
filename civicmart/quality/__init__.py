"""Data tests and monitors for the raw log, staging and the star schema."""
