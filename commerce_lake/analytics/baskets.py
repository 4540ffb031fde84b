"""Market basket analysis. A basket holds a client's purchases from one session."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    monotonically_increasing_id,
    size,
)

from commerce_lake.functions.money import safe_divide, total
from commerce_lake.operators.itemsets import frequent_sets
from commerce_lake.operators.sessions import with_session_start
from commerce_lake.sources.scratch import materialize

SESSION_GAP_SECONDS = 1_800


def _sessionize_purchases(purchases: DataFrame, *columns: str) -> DataFrame:
    session_cols = ["id_client", "date_achat"]
    events = purchases.dropna(subset=session_cols).select(*session_cols, *columns)
    return with_session_start(events, *session_cols, SESSION_GAP_SECONDS)


def baskets(purchases: DataFrame) -> DataFrame:
    """Return one row per session with its start, end, purchase and product counts, and revenue."""
    return (
        _sessionize_purchases(purchases, "produit", "montant")
        .groupBy("id_client", col("session_start").alias("started_at"))
        .agg(
            F.max("date_achat").alias("ended_at"),
            count("*").alias("nb_purchases"),
            count_distinct("produit").alias("nb_products"),
            total("montant").alias("revenue"),
        )
    )


def _get_basket_items(purchases: DataFrame) -> DataFrame:
    """Return each basket's distinct products, co-located and keyed by an integer for cheap grouping.

    The basket key, ``group``, is the minimum row ID (``line``) among its ``nb_items`` rows.
    """
    window = Window.partitionBy("id_client", "session_start")
    return materialize(
        _sessionize_purchases(purchases, "produit")
        .dropna(subset="produit")
        .select("id_client", "session_start", col("produit").alias("item"))
        .distinct()
        .repartition("id_client", "session_start")
        .withColumn("line", monotonically_increasing_id())
        .select(F.min("line").over(window), "item", "line", count("*").over(window))
        .toDF("group", "item", "line", "nb_items")
    )


def find_frequent_itemsets(
    purchases: DataFrame,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 3,
) -> DataFrame:
    """Find product itemsets that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    basket_items = _get_basket_items(purchases)
    num_baskets = basket_items.filter(col("line") == col("group")).count()
    multi_item_baskets = basket_items.filter(col("nb_items") > 1).select(
        "group", "item"
    )
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    return frequent_sets(multi_item_baskets, min_count, max_size).select(
        *(
            get("items.item", index).alias(f"produit_{index + 1}")
            for index in range(max_size)
        ),
        size("items").alias("set_size"),
        col("nb_groups").alias("nb_baskets"),
        safe_divide("nb_groups", lit(num_baskets)).alias("support"),
    )
