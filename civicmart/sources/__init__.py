"""Data sources and sinks: input tables, the publisher's API pages and the warehouse."""
