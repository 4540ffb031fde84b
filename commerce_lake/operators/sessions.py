"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Events are first aggregated into time buckets as wide as the gap. Events in one bucket always share
a session, so only the buckets need sorting. Their number is bounded by the time range, regardless
of a key's event count; ``session_window`` would sort all events of a hot key in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from commerce_lake.functions.dates import epoch_seconds, seconds_between
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.scratch import materialize


def time_bucket(time_col: str, gap_seconds: int) -> Column:
    """Return the index of the time bucket containing a timestamp."""
    return floor(epoch_seconds(col(time_col)) / gap_seconds)


def sessionize_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to spans (``started_at``, ``ended_at``), which may overlap."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        seconds_between(max_previous_end, col("started_at")) <= gap_seconds
    )
    new_session_start = when(is_same_session, None).otherwise(col("started_at"))
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Add the ``session_start`` timestamp to each event."""
    bucketed = materialize(
        events.withColumn("_cell", time_bucket(time_col, gap_seconds))
    )
    spans = bucketed.groupBy(key, "_cell").agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")
    )
    sessions = sessionize_spans(spans, key, gap_seconds).select(
        key, "_cell", "session_start"
    )
    row_struct = struct(*events.columns)
    return salted_lookup(bucketed, sessions, [key, "_cell"], "left", row_struct).drop(
        "_cell"
    )
