"""Structured Streaming jobs that keep tables up to date between full refreshes.

Each job starts and returns a streaming query on a lake. Without an ``interval``, the query
processes all available data and stops; with one, such as ``"1 minute"``, it keeps running. Jobs
can be stopped and restarted at any time without losing or duplicating rows.
"""
