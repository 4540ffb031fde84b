"""Exact quantiles of groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from commerce_lake.operators.ordered import running_sum, scan_in_order
from commerce_lake.operators.skew import salted_lookup


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return, per key, ``nb_values`` and the value at rank ``ceil(p * n)`` for each quantile ``p``.

    ``percentile`` would hold all distinct values of a group in a single task. This counts each
    value instead and computes the cumulative counts in slices.
    """
    counts = df.groupBy(*keys, value).agg(count("*").alias("copies"))
    cumulative_counts = scan_in_order(
        counts, keys, [value], last_place=running_sum("copies")
    )
    group_sizes = cumulative_counts.groupBy(*keys).agg(
        F.sum("copies").alias("nb_values")
    )
    conditions = {
        name: col("last_place") * p.denominator >= col("nb_values") * p.numerator
        for name, p in quantiles.items()
    }
    return (
        salted_lookup(cumulative_counts, group_sizes, keys, "inner", spread_by=value)
        .groupBy(*keys, "nb_values")
        .agg(
            *(
                F.min(when(cond, col(value))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
