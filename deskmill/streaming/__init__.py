"""Structured Streaming versions of the jobs.

No query sets a watermark, because exports and replies arrive days late and every row must be processed. All
writes are idempotent, so restarting a query from its checkpoint neither loses nor duplicates rows.
"""
