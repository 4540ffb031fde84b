"""Structured Streaming jobs on the feeds.

One stream cleans the purchase feed into silver; the live tables consume the rows it appends.
Each job can be stopped and restarted at any point, and none depends on micro-batch size.
"""
