"""Structured Streaming jobs that incrementally update tables.

Each job takes a streaming DataFrame, a store and a ``Run``, and returns the started query.
A job restarted with the same checkpoint folder resumes where it stopped. Writes are idempotent, so
a micro-batch can safely be replayed after a failure.
"""
