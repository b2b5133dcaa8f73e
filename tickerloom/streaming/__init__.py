"""Structured Streaming jobs.

Each job takes a lake and streaming DataFrames, processes the data that arrived since its last run
and returns its output table. Fetches can arrive days late, so by default no late rows are dropped.
Jobs whose state grows over time accept a `max_delay`, which trades completeness for bounded state.
"""
