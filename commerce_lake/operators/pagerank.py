"""Weighted PageRank, iterated until every node's relative error is within a tolerance.

Each iteration computes ``score = jump + damping * inflow``, where ``jump`` is the teleport term.
The fixed point is the same up to scale for any ``jump``. If no score changed by more than
``e * jump``, each is within a relative error ``e`` of the fixed point.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, lit, when

from commerce_lake.operators.keys import lookup, union_by_name
from commerce_lake.sources.scratch import materialize, materialize_as_table

STEPS_PER_CHECK = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return each ``node`` with its in-degree (``nb_sources``) and ``score``. Scores sum to 1.

    ``edges`` has a ``source``, a ``target`` and a transition ``probability``. A walk that reaches
    a dangling node teleports to a random node.
    """
    edges = materialize_as_table(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)"
    )
    nodes = materialize_as_table(
        endpoints.groupBy("node").agg(
            bool_or("is_source").alias("has_exit"),
            count_if(~col("is_source")).alias("nb_sources"),
        )
    )
    # Zero-weight self-loops retain every node across iterations, even those with no incoming edges.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS probability", "has_exit"
    )
    links = union_by_name([edges, self_loops]).withColumnRenamed("source", "node")

    scores = nodes.withColumns({"score": lit(1.0), "moved": lit(1.0)})
    while (
        stats := _iteration_stats(scores, damping)
    ).jump and stats.moved > tolerance / 2 * stats.jump:
        for _ in range(STEPS_PER_CHECK):
            scores = _update_scores(links, scores, stats.jump, damping)
        scores = materialize(scores)
    normalized = scores.select("node", (col("score") / lit(stats.total)).alias("score"))
    return nodes.select("node", "nb_sources").join(normalized, "node")


def _iteration_stats(scores: DataFrame, damping: float) -> Row:
    """Return the total score, the largest score delta and the teleport term preserving the total."""
    teleport_prob = when(col("has_exit"), 1 - damping).otherwise(1.0)
    return scores.agg(
        F.sum("score").alias("total"),
        F.max("moved").alias("moved"),
        avg(col("score") * teleport_prob).alias("jump"),
    ).first()


def _update_scores(
    links: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    new_score = teleport + damping * F.sum(col("probability") * col("score"))
    previous_score = F.max(when(col("has_exit").isNotNull(), col("score")))
    return (
        lookup(links, scores.select("node", "score"), ["node"], "inner")
        .groupBy("target")
        .agg(bool_or("has_exit"), new_score, F.abs(new_score - previous_score))
        .toDF("node", "has_exit", "score", "moved")
    )
