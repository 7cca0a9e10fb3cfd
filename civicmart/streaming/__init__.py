"""Structured Streaming jobs that incrementally update warehouse tables as loads arrive.

A request's latest load takes precedence however late it arrives, so jobs use no watermarks and
never drop late data. Results are independent of arrival order, batch boundaries and restarts.
"""
