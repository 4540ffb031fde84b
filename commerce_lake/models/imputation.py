"""Impute a purchase's product from its amount and client using naive Bayes.

A product's score is the likelihood of the amount given the product, times the client's purchase
frequency for it. Client counts are smoothed towards the global distribution, so a product the
client never bought can still be predicted; among those, only the price bin's best seller needs to
be scored.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, isnotnull, log, when

from commerce_lake.functions.aggregates import top_label_by_score
from commerce_lake.functions.dates import timestamp_literal
from commerce_lake.operators.keys import lookup
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.schemas import PURCHASE_FIELDS
from commerce_lake.sources.scratch import materialize_as_table

# Amounts are binned in steps of 0.5%, and bins are grouped into bands of about 28%.
BIN_WIDTH = 0.005
BINS_PER_BAND = 50
# Upweight purchases from the last six months to account for price drift.
RECENT_DAYS, RECENT_WEIGHT = 182, 4
# Pseudocount that smooths each client's preferences towards the global product distribution.
PRIOR_PURCHASES = 40


def _price_band(price_bin: Column) -> Column:
    return floor(price_bin / BINS_PER_BAND)


def _with_price_bins(purchases: DataFrame) -> DataFrame:
    price_bin = floor(log("montant") / BIN_WIDTH)
    return purchases.withColumns({"bin": price_bin, "band": _price_band(price_bin)})


def _best_sellers(bin_counts: DataFrame, *keys: str) -> DataFrame:
    totals = bin_counts.groupBy(*keys, "produit").agg(F.sum("sold").alias("sold"))
    return totals.groupBy(*keys).agg(
        top_label_by_score("produit", "sold").alias("produit"), F.max("sold")
    )


def _best_by_client_preference(
    labelled: DataFrame, unlabelled: DataFrame, bin_counts: DataFrame
) -> DataFrame:
    """Return the top-scoring product for each client and price bin in ``unlabelled``.

    Candidates are the client's previously purchased products that have sales in that bin.
    """
    grouped = labelled.dropna(subset="id_client").groupBy("id_client", "produit")
    bands = materialize_as_table(bin_counts.select("produit", "band").distinct())
    preferences = salted_lookup(
        grouped.agg(count("*").alias("times")),
        bands,
        ["produit"],
        "inner",
        "id_client",
        labelled,
    )
    product_totals = bin_counts.groupBy("produit").agg(
        F.sum("sold").alias("product_sold")
    )
    target_keys = unlabelled.select("id_client", "band", "bin").distinct()
    candidates = salted_lookup(
        salted_lookup(
            preferences,
            target_keys,
            ["id_client", "band"],
            "inner",
            "produit",
            labelled,
        ),
        materialize_as_table(lookup(bin_counts, product_totals, ["produit"])),
        ["band", "bin", "produit"],
        "inner",
        spread_by="id_client",
        drawn_from=labelled,
    )
    prior_count = (
        PRIOR_PURCHASES * col("product_sold") / bin_counts.agg(F.sum("sold")).scalar()
    )
    scored = candidates.withColumn(
        "score", col("sold") * (1 + col("times") / prior_count)
    )
    return scored.groupBy("id_client", "bin").agg(
        top_label_by_score("produit", "score").alias("by_taste"),
        F.max("score").alias("taste_score"),
    )


def predict_products(
    labelled: DataFrame, unlabelled: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``predicted_produit`` to unlabelled purchases; it is null only if ``labelled`` is empty.

    Unseen amounts fall back to the best seller in their price band, then the overall best seller.
    """
    training = _with_price_bins(labelled)
    targets = _with_price_bins(unlabelled)
    is_recent = col("date_achat") >= timestamp_literal(cutoff - timedelta(RECENT_DAYS))
    weighted_count = F.sum(when(is_recent, RECENT_WEIGHT).otherwise(1)).alias("sold")
    bin_counts = materialize_as_table(
        training.groupBy("band", "bin", "produit").agg(weighted_count)
    )

    candidates = targets
    for lookup_df, keys in (
        (
            _best_by_client_preference(training, targets, bin_counts),
            ["id_client", "bin"],
        ),
        (_best_sellers(bin_counts, "bin").toDF("bin", "by_bin", "bin_score"), ["bin"]),
        (
            _best_sellers(bin_counts, "band").toDF("band", "by_band", "band_score"),
            ["band"],
        ),
    ):
        candidates = salted_lookup(
            candidates, lookup_df, keys, "left", "id_achat", drawn_from=targets
        )
    prediction = coalesce(
        when(col("taste_score") > col("bin_score"), col("by_taste")),
        "by_bin",
        "by_band",
        _best_sellers(bin_counts).select("produit").scalar(),
    )
    return candidates.select(*unlabelled.columns, prediction.alias("predicted_produit"))


def impute_products(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Predict products for unlabelled purchases and for the holdout set starting at ``cutoff``."""
    purchases = materialize_as_table(purchases.select(*PURCHASE_FIELDS))
    is_pre_cutoff = col("date_achat") < timestamp_literal(cutoff)
    is_labelled = isnotnull("produit")
    targets = purchases.filter(~is_labelled | ~is_pre_cutoff).withColumnRenamed(
        "produit", "held_out"
    )
    predictions = predict_products(
        purchases.filter(is_labelled & is_pre_cutoff), targets, cutoff
    )
    return predictions.selectExpr(
        "id_achat", "montant", "held_out AS produit", "predicted_produit"
    )
