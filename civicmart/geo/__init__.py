"""Geospatial analysis of service requests."""
