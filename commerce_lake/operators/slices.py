"""Find the rows at given positions in a sort order without a global sort.

Sampled boundary rows split the sort order into ranges, called slices. The row count of each slice
determines which positions it covers, so only slices with a target position need sorting. The choice
of boundaries only affects performance: every row belongs to exactly one slice.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    floor,
    sequence,
    xxhash64,
)

from commerce_lake.operators.keys import Order, semi_join

ROWS_PER_SLICE, MAX_CUTS = 250, 2**13
SLICE_FIELDS = ("level", "part")


def build_slice_columns(
    df: DataFrame, sort_exprs: dict[str, Column], tiebreaker: str
) -> dict[str, Column]:
    """Build a slice id column, a struct of ``level`` and ``part``, for each sort expression.

    Levels increase with the value, nulls first. A level has multiple parts only if all its rows share
    a value, and parts increase with the unique ``tiebreaker`` column. Frequent values are thus split
    like any other range, and the slices work in both sort directions, with ties always ascending.
    """
    if not sort_exprs:
        return {}
    num_bounds = min(df.count() // ROWS_PER_SLICE + 1, MAX_CUTS)
    sampled = df.orderBy(xxhash64(tiebreaker)).limit(num_bounds)
    aliased = (expr.alias(f"value_{i}") for i, expr in enumerate(sort_exprs.values()))
    tiebreaker_bounds, *value_bounds = (
        sampled.select(tiebreaker, *aliased).toArrow().columns
    )
    return {
        name: _slice(
            expr,
            col(tiebreaker),
            bounds.combine_chunks(),
            tiebreaker_bounds.combine_chunks(),
        )
        for (name, expr), bounds in zip(sort_exprs.items(), value_bounds, strict=True)
    }


def _slice(
    value: Column,
    tiebreaker: Column,
    value_bounds: pa.Array,
    tiebreaker_bounds: pa.Array,
) -> Column:
    """Assign slice ids, with odd levels for boundary values and even levels for the ranges around them.

    The UDF closure captures the boundaries. As literals they would be copied into every plan phase.
    """
    num_bounds = len(tiebreaker_bounds)

    def dense_rank(bounds: pa.Array, batch: pa.Array) -> np.ndarray:
        combined = pa.concat_arrays([bounds.cast(batch.type), batch])
        ranks = pc.rank(combined, tiebreaker="dense").cast(pa.int64())
        return pc.if_else(combined.is_null(), 0, ranks).to_numpy()

    @arrow_udf("level int, part int")
    def assign_slices(values: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        value_ranks = dense_rank(value_bounds, values)
        sort_keys = value_ranks * (len(value_ranks) + 1) + dense_rank(
            tiebreaker_bounds, tiebreakers
        )
        bound_ranks = np.unique(value_ranks[:num_bounds])
        row_ranks = value_ranks[num_bounds:]
        level = bound_ranks.searchsorted(row_ranks, "left") + bound_ranks.searchsorted(
            row_ranks, "right"
        )
        part = np.sort(sort_keys[:num_bounds]).searchsorted(sort_keys[num_bounds:])
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (level, part)], SLICE_FIELDS
        )

    return assign_slices(value, tiebreaker)


def find_slices_for_positions(
    slice_counts: DataFrame, target_ranges: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Return the slices that may contain a target position, with their row offset in ``ahead``.

    ``slice_counts`` holds ``nb_rows`` per slice for each group defined by ``keys``, and ``order``
    sorts the slices within a group. ``target_ranges`` holds 1-based ranges from ``first_place`` to
    ``last_place`` and the ``length`` of their group. The two are joined on blocks of positions,
    with at most a few thousand blocks even for the largest group.
    """

    def explode_blocks(first: Column, last: Column) -> Column:
        block_size = ceil(col("length") / MAX_CUTS)
        return explode(
            sequence(floor(first / block_size), floor(last / block_size))
        ).alias("block")

    group_window = Window.partitionBy(*keys)
    offset = col("ahead")
    num_rows = col("nb_rows")
    with_offsets = slice_counts.withColumns(
        {
            "ahead": F.sum(num_rows).over(group_window.orderBy(*order)) - num_rows,
            "length": F.sum(num_rows).over(group_window),
        }
    )
    slice_blocks = with_offsets.select(
        "*", explode_blocks(offset + 1, offset + num_rows)
    )
    target_blocks = target_ranges.select(
        *keys, explode_blocks(col("first_place"), col("last_place"))
    ).distinct()
    # Force a sort-merge join: the planner ignores rows added by explode and would underestimate a broadcast.
    matched = semi_join(slice_blocks, target_blocks.hint("merge"), [*keys, "block"])
    return matched.select(*slice_counts.columns, "ahead").distinct()
