"""Recommend products using item-based collaborative filtering on purchase co-occurrence.

A product's score is its popularity (share of all buyers) plus its affinity with each product the
client has purchased. Affinity measures co-occurrence in excess of chance. Only statistically
significant pairs are kept, so the model is sparse; other products are scored on popularity alone.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    rint,
    sequence,
    sqrt,
)

from commerce_lake.functions.dates import timestamp_literal
from commerce_lake.operators.cooccurrence import pair_counts
from commerce_lake.operators.keys import lookup, union_by_name, top_per_group
from commerce_lake.operators.ordered import first_rows
from commerce_lake.operators.skew import salted_lookup, shuffle_partitions
from commerce_lake.sources.scratch import materialize, materialize_as_table

# A pair's co-occurrence count must exceed its expected count by this many standard deviations.
MIN_EVIDENCE = 3.0
# Pseudocount added to a product's buyer count to shrink affinities with low support.
PRIOR_BUYERS = 10
# Clients with more products than this are scored across multiple tasks to avoid skew.
LONG_LIST_THRESHOLD = 256


def _learn_item_affinities(
    interactions: DataFrame, catalogue: DataFrame, nb_products: int
) -> DataFrame:
    """Compute the directed affinity (``pull``) of each significant ``item``, ``other`` pair."""
    pairs = pair_counts(
        interactions.selectExpr("id_client AS group", "item"), nb_products, min_groups=2
    )
    stack_expr = "stack(2, low, high, high, low) AS (item, other)"
    directed_pairs = pairs.selectExpr(stack_expr, "nb_groups")
    observed = col("nb_groups")
    # Each item pairs once with every other item purchased by the same client.
    marginals = materialize(
        interactions.groupBy("item").agg(
            F.sum(col("nb_owned") - 1).cast("double").alias("margin")
        )
    )
    joined = lookup(directed_pairs, marginals.join(catalogue, "item"), ["item"])
    joined = lookup(joined, marginals.toDF("other", "other_margin"), ["other"])

    expected = (
        col("margin") * col("other_margin") / marginals.agg(F.sum("margin")).scalar()
    )
    excess = observed - expected
    # Round to multiples of 2**-30 so that sums are exact and ties do not depend on row order.
    affinity = rint(excess / (col("nb_buyers") + PRIOR_BUYERS) * 2**30) / 2**30
    is_significant = excess > MIN_EVIDENCE * sqrt(expected)
    return joined.filter(is_significant).select("item", "other", affinity.alias("pull"))


def _score_candidates(
    interactions: DataFrame, affinities: DataFrame, *partition_cols: str
) -> DataFrame:
    """Compute a per-client ``score`` for each ``item`` related to the client's purchases."""
    # The join fans out, so set the partition count explicitly instead of sizing it from the input.
    partitioned = interactions.repartition(
        shuffle_partitions(interactions), *partition_cols
    )
    return (
        salted_lookup(
            partitioned,
            affinities,
            ["item"],
            "inner",
            "id_client",
            drawn_from=interactions,
        )
        .groupBy("id_client", col("other").alias("item"))
        .agg((F.sum("pull") + F.max("popularity")).alias("score"))
        .filter(col("score") > 0)
    )


def recommend(purchases: DataFrame, cutoff: date, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` products per buyer, excluding those already purchased."""
    history = purchases.filter(col("date_achat") < timestamp_literal(cutoff))
    purchased = materialize(history.select("id_client", "produit").dropna().distinct())
    buyer_counts = materialize(
        purchased.groupBy("produit").agg(count("*").alias("nb_buyers"))
    )
    nb_products = buyer_counts.count()
    nb_clients = purchased.agg(count_distinct("id_client")).scalar()
    # Assign item IDs in descending order of popularity.
    catalogue = materialize_as_table(
        first_rows(buyer_counts, [desc("nb_buyers"), "produit"], nb_products)
        .withColumnRenamed("position", "item")
        .withColumn("popularity", col("nb_buyers") / nb_clients)
    )
    popularity = catalogue.select("item", "popularity")
    indexed = salted_lookup(
        purchased, catalogue, ["produit"], "inner", spread_by="id_client"
    )
    item_counts = purchased.groupBy("id_client").agg(count("*").alias("nb_owned"))
    joined = salted_lookup(
        indexed, item_counts, ["id_client"], "inner", "item", drawn_from=purchased
    )
    interactions = materialize(joined.select("id_client", "item", "nb_owned"))

    # A self-affinity of -inf excludes products that the client has already purchased.
    exclusions = catalogue.select(
        "item", col("item").alias("other"), lit(-math.inf).alias("pull")
    )
    affinities = materialize_as_table(
        union_by_name(
            [_learn_item_affinities(interactions, catalogue, nb_products), exclusions]
        ).join(popularity.withColumnRenamed("item", "other"), "other")
    )
    is_heavy_buyer = col("nb_owned") > LONG_LIST_THRESHOLD
    related = union_by_name(
        [
            _score_candidates(
                interactions.filter(~is_heavy_buyer), affinities, "id_client"
            ),
            _score_candidates(
                interactions.filter(is_heavy_buyer), affinities, "id_client", "item"
            ),
        ]
    )
    # For a client with k products, the top k + limit contain the best popularity-only candidates.
    most_popular = sequence(lit(1), least(count("*") + limit, lit(nb_products)))
    fallbacks = interactions.groupBy("id_client").agg(
        explode(most_popular).alias("item")
    )
    popular = lookup(
        fallbacks.join(interactions, ["id_client", "item"], "left_anti"),
        popularity,
        ["item"],
    )

    def select_top_items(scored: DataFrame) -> DataFrame:
        return top_per_group(scored, ["id_client"], [desc("score"), "item"], limit)

    candidates = union_by_name(
        [select_top_items(related), popular.withColumnRenamed("popularity", "score")]
    )
    top_items = select_top_items(
        candidates.groupBy("id_client", "item").agg(F.max("score").alias("score"))
    )
    return lookup(top_items, catalogue, ["item"]).select(
        "id_client", col("position").cast("int"), "produit", "score"
    )
