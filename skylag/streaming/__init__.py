"""Structured Streaming jobs.

Each job stores its checkpoint and table under one output directory and can be restarted
without losing or duplicating messages. Late messages are never dropped, so only the job with a
bounded deduplication window uses a watermark.
"""
