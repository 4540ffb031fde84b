"""Reference dates for the built-in queries.

Transforms take their dates as arguments. Only the ``queries`` modules pin them, so that results
are reproducible regardless of when a query runs.
"""

from datetime import date, datetime

SNAPSHOT_TIME = datetime(2025, 3, 1, 12)
"""The as-of time used to timestamp rows and to compute tenure and recency."""

HOLDOUT_START = date(2024, 10, 1)
"""Models are trained on purchases before this date and evaluated on those on or after it."""
