"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a state folder on shared storage, and returns the started
query. By default a job processes all available data and stops, ready to be restarted by a
scheduler; given an ``interval`` it keeps running. Restarts and replayed batches are idempotent,
because every table and output records which batches have been committed to it.
"""
