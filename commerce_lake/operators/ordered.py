"""Ranks, running totals and lagged values over groups of any size.

A window processes each group in a single task. ``scan_in_order`` instead range-partitions on both
the key and the sort order, splitting a large group into consecutive slices. The window runs within
each slice, and results from earlier slices are carried over in a table of two rows per slice.
``scan_in_time`` derives the slice from the time instead, so its rows are shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
    width_bucket,
)

from commerce_lake.operators.keys import Order, lookup
from commerce_lake.operators.skew import hot_key_salt_counts
from commerce_lake.sources.scratch import materialize

MAX_TOP_K = 1_000


@dataclass(frozen=True)
class Measure:
    """A window calculation over the current and preceding rows of a group."""

    within_slice: Callable[[WindowSpec], Column]
    """Computes the slice-local value, ignoring earlier slices."""
    gather: Callable[[Column], Column]
    """Aggregates the carry-out values of the group's earlier slices into the carry-in."""
    complete: Callable[[Column, Column], Column]
    """Combines the slice-local value and the carry-in into the final value."""
    handed_on: Callable[[WindowSpec], Column] | None = None
    """Computes the carry-out on a slice's last row. Defaults to that row's slice-local value."""


def _null_safe_add(local: Column, carried: Column) -> Column:
    return coalesce(carried + local, local, carried)


def _over_cumulative_rows(aggregate: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def rank() -> Measure:
    """Return a measure for the rank: 1 plus the number of rows that sort strictly earlier."""
    return Measure(F.rank().over, F.sum, _null_safe_add, handed_on=row_number().over)


def running_sum(value: Column | str) -> Measure:
    """Return a measure for the cumulative sum, including the current row."""
    return Measure(_over_cumulative_rows(F.sum(value)), F.sum, _null_safe_add)


def running_max(value: Column | str) -> Measure:
    """Return a measure for the cumulative maximum, including the current row and ignoring nulls."""
    return Measure(_over_cumulative_rows(F.max(value)), F.max, greatest)


def _over_cumulative_range(
    aggregate: Column, offset: int
) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rangeBetween(Window.unboundedPreceding, offset)
    )


def sum_before(value: Column | str) -> Measure:
    """Return a measure for the sum over strictly earlier times. Order by an integer time only."""
    return Measure(
        _over_cumulative_range(F.sum(value), -1),
        F.sum,
        _null_safe_add,
        handed_on=_over_cumulative_range(F.sum(value), 0),
    )


def max_before(value: Column | str) -> Measure:
    """Like ``sum_before``, but for the maximum non-null value."""
    return Measure(
        _over_cumulative_range(F.max(value), -1),
        F.max,
        greatest,
        handed_on=_over_cumulative_range(F.max(value), 0),
    )


def previous_row(*columns: str) -> Measure:
    """Return a measure for the previous row's ``columns`` as a struct; null on a group's first row."""
    row = struct(*columns)
    last_non_null = partial(last, ignorenulls=True)
    return Measure(lag(row).over, last_non_null, coalesce, handed_on=lambda _: row)


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Measure
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order``.

    Without keys the whole table is one group. This eagerly reads ``rows`` twice, first to choose
    the slice boundaries. Materialise the input if its last transformation is expensive.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    group_key = struct(lit(0).alias("_all"), *keys)
    scanned = _scan_slices(partitioned, keys, order, measures).withColumn(
        "_group", group_key
    )
    # Safe to broadcast: at most one row per shuffle partition, regardless of table size.
    carry_in = broadcast(_compute_carry_in(scanned, measures))
    joined = scanned.join(carry_in, ["_slice", "_group"], "left")
    return joined.select(*rows.columns, *_apply_carry_in(measures))


def scan_in_time(
    rows: DataFrame, keys: Sequence[str], time: Column, ties: Order, **measures: Measure
) -> DataFrame:
    """Like ``scan_in_order``, for a sort order that starts with a non-null numeric ``time``.

    Only hot keys are split, into equal-width time buckets. This reads ``rows`` up to three times.
    """
    order = [time, *ties]
    nb_slices = hot_key_salt_counts(rows.select(*keys))
    if nb_slices is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: m.within_slice(window) for name, m in measures.items()}
        )

    # Outlier timestamps must not widen the buckets; their rows fall in the two outer slices.
    start, end = rows.agg(percentile_approx(time, [0.002, 0.998])).first()[0]
    bucket = width_bucket(time, lit(start), lit(end + 1), nb_slices)
    is_hot = nb_slices > 1
    bucketed = rows.withColumn("_slice", when(is_hot, bucket).otherwise(0))
    scanned = _scan_slices(bucketed, keys, order, measures)

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_cols = [
        measure.gather(_carry_out_value(name, measure)).over(carry_window).alias(name)
        for name, measure in measures.items()
    ]
    last_rows = scanned.filter(is_hot & col("_at_end").isNotNull())
    # Safe to broadcast: a few rows per shuffle partition, regardless of table size.
    carry_in = broadcast(
        last_rows.select(*keys, "_slice", struct(*carry_in_cols).alias("_carried"))
    )
    return lookup(scanned, carry_in, [*keys, "_slice"]).select(
        *rows.columns, *_apply_carry_in(measures)
    )


def _scan_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, measures: dict[str, Measure]
) -> DataFrame:
    """Compute the measures per ``_slice``, setting ``_at_end`` on each group's last row in it."""
    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    is_last = lead("_slice").over(window).isNull()
    carry_out_cols = [
        m.handed_on(window).alias(name) for name, m in measures.items() if m.handed_on
    ]
    return materialize(
        rows.select(
            "*",
            *(
                measure.within_slice(window).alias(name)
                for name, measure in measures.items()
            ),
            when(is_last, struct("_slice", *carry_out_cols)).alias("_at_end"),
        )
    )


def _carry_out_value(name: str, measure: Measure) -> Column:
    return col(f"_at_end.{name}" if measure.handed_on else name)


def _apply_carry_in(measures: dict[str, Measure]) -> list[Column]:
    carry_in = col("_carried")
    return [
        m.complete(col(name), carry_in[name]).alias(name)
        for name, m in measures.items()
    ]


def _compute_carry_in(scanned: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    """Compute the carry-in for each slice's first group from that group's earlier slices.

    Only a slice's first group can start in an earlier slice, and only its last can continue past it.
    """
    carry_out_cols = [
        _carry_out_value(name, measure).alias(name)
        for name, measure in measures.items()
    ]
    slice_summaries = (
        scanned.filter(col("_at_end").isNotNull())
        .groupBy("_slice")
        .agg(
            F.min("_group").alias("first_group"),
            F.max("_group").alias("last_group"),
            max_by(struct(*carry_out_cols), "_group").alias("handed"),
        )
    )
    boundaries = slice_summaries.selectExpr(
        "_slice",
        "stack(2, false, first_group, NULL, true, last_group, handed) AS (is_end, _group, handed)",
    )
    carry_window = Window.partitionBy("_group").orderBy("_slice", "is_end")
    carry_in_cols = [
        measure.gather(col("handed")[name]).over(carry_window).alias(name)
        for name, measure in measures.items()
    ]
    carry_in = boundaries.withColumn("_carried", struct(*carry_in_cols)).filter(
        ~col("is_end")
    )
    return carry_in.select("_slice", "_group", "_carried")


def first_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in a total order, with their 1-based ``position``.

    A small limit runs as a top-k, which avoids a full sort. A large limit is ranked in slices to
    avoid processing all rows in a single task.
    """
    if limit > MAX_TOP_K:
        return scan_in_order(rows, [], order, position=rank()).filter(
            col("position") <= limit
        )
    position = row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(limit).withColumn("position", position)
