"""Batch jobs that keep a warehouse up to date. Scheduling is left to the caller."""
