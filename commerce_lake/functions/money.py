"""Money arithmetic whose results do not depend on how the rows are partitioned.

Amounts are stored as doubles but summed as decimals with a scale of six. Sums are cast back to
double before division or rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

EXACT_SUM_TYPE = "decimal(38,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount to decimal, leaving precision headroom so sums do not overflow."""
    return _to_column(amount).cast("decimal(28,6)")


def exact_sum(amount: Column | str) -> Column:
    """Sum the amounts as decimals; return null if there are none."""
    return F.sum(to_decimal(amount))


def as_double(value: Column | str) -> Column:
    """Cast a value to the nearest double."""
    return _to_column(value).cast("double")


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return coalesce(_to_column(value), lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts exactly and cast to double; return 0 if there are none."""
    return zero_if_null(as_double(exact_sum(amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; return null if ``denominator`` is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is 0."""
    return safe_divide(numerator, denominator) * 100


def round_cents(value: Column | str) -> Column:
    """Round to cents by scaling by 100, rounding half to even and scaling back.

    ``round`` and ``bround`` use the decimal representation instead and give different results for
    many half-cent values. Adding zero normalises negative zero.
    """
    return rint(as_double(value) * 100) / 100 + 0.0
