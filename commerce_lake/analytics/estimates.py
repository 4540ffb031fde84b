"""Approximate aggregations using sketches: a single pass with bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from commerce_lake.functions.dates import month_label, month_number
from commerce_lake.schemas import Table

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "produit": "string",
        "annee_mois": "string",
        "nb_purchases": "bigint",
        "buyers": "binary",
    },
    key=("produit", "annee_mois"),
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
# Limits a quantile's rank error to 1/2,000 of the row count.
QUANTILE_ACCURACY = 2_000
SKETCH_MERGE_GROUPS = 256


def buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers for each product and month."""
    return (
        purchases.dropna(subset=["id_client", "date_achat", "produit"])
        .groupBy("produit", month_number("date_achat").alias("month"))
        .agg(
            count("*").alias("nb_purchases"),
            hll_sketch_agg("id_client", SKETCH_LG_CONFIG_K).alias("buyers"),
        )
        .withColumn("annee_mois", month_label(col("month")))
        .select(BUYER_SKETCHES.columns)
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers at every level of the product-month cube."""
    return sketches.cube("produit", "annee_mois").agg(
        F.sum("nb_purchases").alias("nb_purchases"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the given percentiles of purchase amount for each country."""
    quantiles = [percentile / 100 for percentile in percentiles]
    by_country = sales.groupBy("pays").agg(
        count("*").alias("nb_purchases"),
        percentile_approx("montant", quantiles, QUANTILE_ACCURACY).alias("amounts"),
    )
    exploded = inline(arrays_zip(lit(list(percentiles)), "amounts"))
    return by_country.select("*", exploded.alias("percent", "approx_amount")).select(
        "pays", "percent", "nb_purchases", "approx_amount"
    )


def find_frequent_buyers(purchases: DataFrame, k: int = 1_000) -> DataFrame:
    """Find heavy hitters, clients with at least ``1 / k`` of purchases, using a fixed-size sketch.

    With ``m`` counters, the error is less than ``3 / m`` of the row count. Using ``12 * k``
    counters keeps it below 25% of the threshold, so filtering at 75% of the threshold returns
    every heavy hitter and no client below 50% of it.
    """
    max_results = lit(2 * k)
    num_counters = lit(12 * k)
    sketch = call_function("approx_top_k_accumulate", "id_client", num_counters)
    # Merge in two stages so that no single task receives every partition's sketch.
    partial_sketches = (
        purchases.dropna(subset="id_client")
        .groupBy(spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("nb_rows"))
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_buyers = call_function("approx_top_k_estimate", merged_sketch, max_results)
    return (
        partial_sketches.groupBy(lit(True))
        .agg(top_buyers.alias("top"), F.sum("nb_rows").alias("total_purchases"))
        .select(inline("top").alias("id_client", "approx_purchases"), "total_purchases")
        .filter(col("approx_purchases") * 4 * k >= col("total_purchases") * 3)
    )
