"""Anomaly checks for purchases and product names that pass cleaning."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, desc, when

from commerce_lake.functions.dates import (
    epoch_seconds,
    seconds_between,
    timestamp_literal,
)
from commerce_lake.functions.money import to_decimal, total
from commerce_lake.operators.edit_distance import edit_distance_join
from commerce_lake.operators.keys import keep_first
from commerce_lake.operators.ordered import previous_row, scan_in_time
from commerce_lake.operators.quantiles import exact_quantiles
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.scratch import materialize


def implausible_dates(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Return purchases dated after the run or before client sign-up, with the gap in days."""
    purchased_at = col("date_achat")
    now = timestamp_literal(run_time)
    is_future = purchased_at > now
    days_off = when(is_future, datediff(purchased_at, now)).otherwise(
        datediff("date_inscription", purchased_at)
    )
    return sales.filter(is_future | (purchased_at < col("date_inscription"))).select(
        "id_achat",
        "id_client",
        "date_achat",
        "date_inscription",
        "montant",
        when(is_future, "future").otherwise("before_signup").alias("problem"),
        days_off.alias("days_off"),
    )


def duplicate_charges(purchases: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return purchases that repeat a client, product and amount within ``within_seconds``."""
    charge_key = ["id_client", "montant", "produit"]
    order_by = ["date_achat", "id_achat"]
    non_null = materialize(purchases.select(*charge_key, *order_by).dropna())
    gap_seconds = seconds_between(col("before.date_achat"), col("date_achat"))
    event_time = epoch_seconds(col("date_achat"))
    return (
        scan_in_time(
            non_null,
            charge_key,
            event_time,
            ["id_achat"],
            before=previous_row(*order_by),
        )
        .filter(gap_seconds <= within_seconds)
        .select(
            "id_achat",
            "id_client",
            "produit",
            "montant",
            col("before.id_achat").alias("previous_id_achat"),
            gap_seconds.cast("int").alias("seconds_apart"),
        )
    )


def price_outliers(
    purchases: DataFrame, min_purchases: int = 20, iqr_factor: int = 3
) -> DataFrame:
    """Return purchases priced more than ``iqr_factor`` IQRs outside their product's quartiles."""
    prices = materialize(
        purchases.select("id_achat", "produit", "montant").dropna(subset="produit")
    )
    quartiles = exact_quantiles(
        prices,
        ["produit"],
        "montant",
        q1=Fraction(1, 4),
        median=Fraction(1, 2),
        q3=Fraction(3, 4),
    )
    margin = (to_decimal("q3") - to_decimal("q1")) * iqr_factor
    bounds = quartiles.filter(col("nb_values") >= min_purchases).withColumns(
        {"floor": to_decimal("q1") - margin, "ceiling": to_decimal("q3") + margin}
    )
    amount = to_decimal("montant")
    side = when(amount < col("floor"), "low").when(amount > col("ceiling"), "high")
    return (
        salted_lookup(prices, bounds, ["produit"], "inner", spread_by="id_achat")
        .select(*prices.columns, "q1", "median", "q3", side.alias("side"))
        .dropna(subset="side")
    )


def misspelt_products(
    purchases: DataFrame, max_distance: int = 2, min_ratio: int = 10
) -> DataFrame:
    """Return likely misspelt product names, each with its best suggested correction.

    A suggestion is within ``max_distance`` edits and sells at least ``min_ratio`` times as often.
    """
    product_stats = materialize(
        purchases.filter(col("produit") != "")
        .groupBy("produit")
        .agg(count("*").alias("nb_purchases"), total("montant").alias("revenue"))
    )
    frequent = product_stats.filter(col("nb_purchases") >= min_ratio)
    suggestions = frequent.selectExpr(
        "produit AS suggested", "nb_purchases AS suggested_purchases"
    )
    candidates = (
        edit_distance_join(product_stats, frequent, "produit", "produit", max_distance)
        .toDF("produit", "suggested", "distance")
        .join(product_stats, "produit")
        .join(suggestions, "suggested")
        .select(
            "produit",
            "suggested",
            "distance",
            "nb_purchases",
            "revenue",
            "suggested_purchases",
        )
    )
    matches = candidates.filter(
        col("suggested_purchases") >= col("nb_purchases") * min_ratio
    )
    order_by = ["distance", desc("suggested_purchases"), "suggested"]
    return keep_first(matches, ["produit"], order_by)
