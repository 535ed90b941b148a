"""Structured Streaming jobs whose final result does not depend on arrival order, batching, late data or restarts.

Each job returns the queries it started, to be passed to :func:`~shelflife.streaming.runner.await_all`.
"""
