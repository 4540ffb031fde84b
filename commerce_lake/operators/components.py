"""Connected components by alternating large-star and small-star steps.

The number of iterations is logarithmic, not linear, in the length of the longest path (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Each step is a per-node minimum and a
salted join, so a node's neighbours are never collected in a single task. Between iterations, paths
contained in one batch of edges are contracted locally, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.scratch import materialize_as_table


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id it is connected to.

    Node ids are 64-bit integers. Isolated nodes and each component's smallest node are omitted.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize_as_table(_collapse_batches(edges))
    while not _is_forest_of_stars(edges):
        edges = materialize_as_table(
            _collapse_batches(_small_star(_large_star(edges), edges))
        )
    return edges.toDF("node", "component")


def _collapse_batches(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with star graphs that have the same connectivity."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                [batch["high"], batch["low"]], return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = nodes != nodes[root]
            yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    return edges.distinct().mapInArrow(collapse, "high bigint, low bigint")


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salted_lookup(
        edges, _lowest_neighbours(edges, "low"), ["low"], "left", "high"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, stored_edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour.

    Hot keys are detected in ``stored_edges``, which has the same ``high`` endpoints.
    """
    min_neighbours = _lowest_neighbours(edges, "high")
    joined = salted_lookup(
        edges, min_neighbours, ["high"], "inner", "low", drawn_from=stored_edges
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()
