"""Structured Streaming jobs over the feeds and tables.

Each job processes data that arrived since its last run on the same ``output`` and returns the
cumulative result. Each micro-batch is published as a release that ``Station.open`` can read at any time.
"""
