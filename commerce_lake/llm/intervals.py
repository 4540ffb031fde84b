"""Merge, join and replace half-open intervals ``[start, end)`` within documents.

Implemented entirely with the DataFrame API. No group is larger than one document's intervals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, computing ``aggregates`` for each result."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(running_window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *aggregates)
    )


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell: int
) -> DataFrame:
    """Join overlapping intervals with equal keys, returning each pair exactly once.

    The right interval is returned as ``other_start`` and ``other_end``. This is a range join with
    bins of size ``cell``, so the cost for a long document scales with the number of overlaps rather
    than quadratically with the number of intervals.
    """

    def to_bin(position: Column) -> Column:
        return floor(position / cell)

    bins = explode(sequence(to_bin(col("start")), to_bin(col("end") - 1)))
    binned_right = right.withColumn("cell", bins).withColumnsRenamed(
        {"start": "other_start", "end": "other_end"}
    )
    overlap_start = greatest("start", "other_start")
    return (
        left.withColumn("cell", bins)
        .join(binned_right, [*keys, "cell"])
        .filter(overlap_start < least("end", "other_end"))
        .filter(to_bin(overlap_start) == col("cell"))
        .drop("cell")
    )


def spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    """Collect ``fields`` into a sorted ``spans`` array for each document that has intervals."""
    sorted_spans = sort_array(collect_list(struct(*fields)))
    return spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))


def attach_spans(texts: DataFrame, spans: DataFrame, *fields: str) -> DataFrame:
    """Left-join ``texts`` with ``spans_by_document``, using an empty array for unmatched rows."""
    doc_spans = spans_by_document(spans, *fields)
    empty_spans = array().cast(doc_spans.schema["spans"].dataType)
    return texts.join(doc_spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )


def covered_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint intervals."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace sorted, disjoint byte spans of UTF-8 text with ``replacement``, returning binary."""

    def extract_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], length(data))
            return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
                "string"
            )

        return transform(sequence(lit(0), size(spans)), extract_gap)

    # Spark's binary/string casts don't validate UTF-8, so partial characters are preserved.
    return array_join(let(text.cast("binary"), extract_gaps), replacement).cast(
        "binary"
    )
