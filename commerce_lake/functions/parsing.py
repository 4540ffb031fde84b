"""Strict parsers for raw strings. They return null for invalid input and never raise.

Spark's casts are lenient (``12d`` is a double, ``2024-3`` a timestamp), so each cast is guarded by
a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id, when

MAX_AMOUNT = 1e14
FIRST_YEAR, LAST_YEAR = 1678, 2261

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_number(text: Column) -> Column:
    """Check for digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse a purchase amount, which must be positive and below ``MAX_AMOUNT``."""
    amount = text.try_cast("double")
    return when(is_number(text) & (amount > 0) & (amount < MAX_AMOUNT), amount)


def parse_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date as a timestamp at midnight."""
    return _parse_time(text, _DATE_PATTERN)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timezone-naive timestamp."""
    return _parse_time(text, _TIMESTAMP_PATTERN)


def _parse_time(text: Column, pattern: str) -> Column:
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    return when(in_range & text.rlike(pattern), text.try_cast("timestamp_ntz"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Mark ``value`` as nondeterministic so downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    reparses every row for each filter. It skips projections that read the partition id, as it does
    those with an ``asNondeterministic`` function. Column pruning still applies.
    """
    return when(spark_partition_id() >= 0, value)
