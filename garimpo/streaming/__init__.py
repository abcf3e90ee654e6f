"""Structured Streaming jobs that incrementally update stored tables.

Scraper runs can be loaded a week late, so no job drops late-arriving data. Results are
independent of micro-batch boundaries, arrival order and restarts.
"""
