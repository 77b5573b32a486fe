"""Structured Streaming versions of the jobs.

``jobs`` starts them on any input stream. ``queries`` replays a stored table through them to rebuild a job's
tables from historical data.
"""
