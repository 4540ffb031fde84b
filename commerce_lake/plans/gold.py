"""The four gold marts.

Each mart excludes only the purchases missing its own grouping key, so totals can differ. Sales counts
skip null purchase ids, while sums and averages cover every row. Purchases are always aggregated
by client before any join, which reduces a hot client key to a few rows per partition.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, when

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.aggregates import top_label_by_score
from commerce_lake.functions.dates import month_label, month_number, timestamp_literal
from commerce_lake.functions.money import (
    exact_sum,
    zero_if_null,
    percent,
    safe_divide,
    round_cents,
)
from commerce_lake.operators.keys import lookup, union_by_name
from commerce_lake.operators.skew import fits_broadcast, hot_key_salt_counts
from commerce_lake.schemas import CLIENTS
from commerce_lake.sources.scratch import materialize, materialize_as_table

# Additive measures used by every mart: row count, count of non-null purchase ids, and exact revenue.
SUM_COLUMNS = ("nb_rows", "nb_sales", "revenue")


class Marts(NamedTuple):
    """The marts from one gold build, in the order of ``schemas.MARTS``."""

    client_summary: DataFrame
    product_analytics: DataFrame
    monthly_sales: DataFrame
    country_analytics: DataFrame


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("nb_rows"),
        count("id_achat").alias("nb_sales"),
        exact_sum("montant").alias("revenue"),
    ]


def aggregate_by_client(purchases: DataFrame) -> DataFrame:
    """Compute ``SUM_COLUMNS`` for each buyer."""
    return purchases.groupBy("id_client").agg(*_sales_aggregates())


def group_by_client_and_product(
    df: DataFrame, partition_col: Column | None = None
) -> GroupedData:
    """Group by client and product, co-locating all of a client's groups in one task.

    If ``partition_col`` gives each client's storage partition, each task gets only a few to write.
    """
    if partition_col is None:
        return df.repartition("id_client").groupBy("id_client", "produit")
    repartitioned = df.withColumn("_folder", partition_col).repartitionByRange(
        "_folder", "id_client"
    )
    return repartitioned.groupBy("_folder", "id_client", "produit")


def aggregate_by_client_and_product(
    purchases: DataFrame, partition_col: Column | None = None
) -> DataFrame:
    """Compute ``SUM_COLUMNS`` and the min and max amount and date per client and product.

    Few clients buy the same product often, so map-side aggregation would only widen the rows. They
    are repartitioned by client unaggregated, which also co-locates each client's results for later
    rollups. Only hot keys are aggregated before the shuffle.
    """
    if fits_broadcast(purchases):
        return _aggregate_groups(purchases.groupBy("id_client", "produit"))
    # The id is only counted, so replace it with a constant to reduce the shuffle size.
    compact = purchases.withColumn("id_achat", when(isnotnull("id_achat"), True))
    if (salt_count := hot_key_salt_counts(purchases.select("id_client"))) is None:
        return _aggregate_groups(group_by_client_and_product(compact, partition_col))
    unskewed = compact.filter(salt_count == 1)
    skewed = compact.filter(salt_count != 1)
    groups = group_by_client_and_product(unskewed, partition_col), skewed.groupBy(
        "id_client", "produit"
    )
    return union_by_name(map(_aggregate_groups, groups))


def _aggregate_groups(groups: GroupedData) -> DataFrame:
    return groups.agg(
        *_sales_aggregates(),
        F.min("montant").alias("lowest"),
        F.max("montant").alias("highest"),
        F.min("date_achat").alias("earliest"),
        F.max("date_achat").alias("latest"),
    ).drop("_folder")


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up the output of ``aggregate_by_client_and_product``."""
    return [
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        *(F.min(name).alias(name) for name in ("lowest", "earliest")),
        *(F.max(name).alias(name) for name in ("highest", "latest")),
    ]


def _one_if_zero(divisor: Column) -> Column:
    return when(divisor == 0, 1).otherwise(divisor)


def client_summary(
    clients: DataFrame, purchases: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each client's spend, favourite product, tenure in days and annualised spend."""
    return client_mart(clients, aggregate_by_client_and_product(purchases), run_time)


def client_mart(
    clients: DataFrame, aggregates: DataFrame, run_time: datetime
) -> DataFrame:
    """Build ``client_summary`` from the output of ``aggregate_by_client_and_product``."""
    return _with_spend(clients, _rollup_by_buyer(aggregates), run_time)


def _rollup_by_buyer(aggregates: DataFrame) -> DataFrame:
    favourite_product = top_label_by_score("produit", "nb_rows").alias("produit_favori")
    return aggregates.groupBy("id_client").agg(*rollup_aggregates(), favourite_product)


def _with_spend(
    clients: DataFrame, buyer_stats: DataFrame, run_time: datetime
) -> DataFrame:
    return clients.join(buyer_stats, "id_client", "left").select(
        *CLIENTS.columns[:-1],
        timestamp_literal(run_time).alias("processed_at"),
        *(
            expr.alias(name)
            for name, expr in client_metrics(lit(run_time.date())).items()
        ),
    )


def client_metrics(today: Column) -> dict[str, Column]:
    """Derive client metrics as of ``today`` from sign-up date, aggregates and favourite product."""
    # Sign-ups are at midnight, so calendar days equal elapsed days rounded down.
    tenure_days = datediff(today, "date_inscription").cast("bigint")
    revenue = zero_if_null("revenue")
    return {
        "nb_achats": zero_if_null("nb_sales"),
        "montant_total": round_cents(revenue),
        "montant_moyen": round_cents(zero_if_null(safe_divide("revenue", "nb_rows"))),
        "montant_min": col("lowest"),
        "montant_max": col("highest"),
        "premier_achat": col("earliest"),
        "dernier_achat": col("latest"),
        "produit_favori": col("produit_favori"),
        "jours_depuis_inscription": tenure_days,
        "valeur_client": round_cents(
            safe_divide(revenue, _one_if_zero(tenure_days)) * 365
        ),
    }


def product_analytics(purchases: DataFrame, run_time: datetime) -> DataFrame:
    """Return each product's sales, prices, distinct buyers and share of revenue."""
    return product_mart(materialize(aggregate_by_product(purchases)), run_time)


def aggregate_by_product(purchases: DataFrame) -> DataFrame:
    """Compute the sales aggregates and ``nb_buyers`` for each product."""
    return _rollup_by_product(aggregate_by_client_and_product(purchases))


def _rollup_by_product(aggregates: DataFrame) -> DataFrame:
    return (
        aggregates.filter(col("produit").isNotNull())
        .groupBy("produit")
        .agg(*rollup_aggregates(), count("id_client").alias("nb_buyers"))
    )


def product_mart(product_stats: DataFrame, run_time: datetime) -> DataFrame:
    """Build ``product_analytics`` from materialised per-product aggregates and ``nb_buyers``."""
    total_revenue = product_stats.agg(F.sum("revenue")).scalar()
    return product_stats.select(
        "produit",
        col("nb_sales").alias("nb_ventes"),
        round_cents("revenue").alias("revenu_total"),
        round_cents(safe_divide("revenue", "nb_rows")).alias("prix_moyen"),
        col("lowest").alias("prix_min"),
        col("highest").alias("prix_max"),
        col("nb_buyers").alias("nb_clients_uniques"),
        col("earliest").alias("premiere_vente"),
        col("latest").alias("derniere_vente"),
        round_cents(percent("revenue", total_revenue)).alias("part_marche_pct"),
        timestamp_literal(run_time).alias("processed_at"),
    )


def monthly_sales(purchases: DataFrame, run_time: datetime) -> DataFrame:
    """Return the sales, distinct buyers and top product for each month with a purchase."""
    dated_purchases = purchases.filter(col("date_achat").isNotNull())
    # Compute two grouping sets in one pass: by product for the sums, and by buyer for the distinct count.
    grouping_sets = (
        dated_purchases.withColumn("month", month_number("date_achat"))
        .selectExpr(
            "month",
            """stack(2, true, produit, NULL, id_achat, montant, false, NULL, id_client, NULL, NULL)
                AS (is_product, produit, id_client, id_achat, montant)""",
        )
        .groupBy("month", "is_product", "produit", "id_client")
        .agg(*_sales_aggregates())
    )
    monthly_stats = grouping_sets.groupBy("month").agg(
        *(
            F.sum(when(col("is_product"), col(name))).alias(name)
            for name in SUM_COLUMNS
        ),
        count("id_client").alias("nb_buyers"),
        top_label_by_score("produit", "revenue").alias("top_produit"),
    )
    return monthly_stats.select(
        month_label(col("month")).alias("annee_mois"),
        col("nb_sales").alias("nb_ventes"),
        round_cents("revenue").alias("revenu_total"),
        round_cents(safe_divide("revenue", "nb_rows")).alias("panier_moyen"),
        col("nb_buyers").alias("nb_clients_uniques"),
        "top_produit",
        timestamp_literal(run_time).alias("processed_at"),
    )


def country_analytics(
    clients: DataFrame, purchases: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the sales, revenue per buyer and conversion rate for each country with a client."""
    return country_mart(
        _rollup_by_country(clients, aggregate_by_client(purchases)), run_time
    )


def _rollup_by_country(clients: DataFrame, buyer_stats: DataFrame) -> DataFrame:
    client_stats = lookup(clients.select("id_client", "pays"), buyer_stats, CLIENTS.key)
    return client_stats.groupBy("pays").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in SUM_COLUMNS),
        count(when(col("nb_rows") > 0, col("id_client"))).alias("nb_buyers"),
        count("*").alias("nb_clients"),
    )


def country_mart(country_stats: DataFrame, run_time: datetime) -> DataFrame:
    """Build ``country_analytics`` from per-country ``SUM_COLUMNS``, ``nb_buyers`` and ``nb_clients``."""
    return country_stats.filter(col("pays").isNotNull()).select(
        "pays",
        col("nb_sales").alias("nb_achats"),
        round_cents("revenue").alias("revenu_total"),
        round_cents(safe_divide("revenue", "nb_rows")).alias("panier_moyen"),
        col("nb_buyers").alias("nb_clients_actifs"),
        col("nb_clients").alias("nb_clients_total"),
        round_cents(safe_divide("revenue", _one_if_zero(col("nb_buyers")))).alias(
            "revenu_par_client"
        ),
        round_cents(percent("nb_buyers", "nb_clients")).alias("taux_conversion_pct"),
        timestamp_literal(run_time).alias("processed_at"),
    )


def build_mart(
    name: str, clients: DataFrame, purchases: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a single mart by name."""
    match name:
        case "client_summary":
            return client_summary(clients, purchases, run_time)
        case "product_analytics":
            return product_analytics(purchases, run_time)
        case "monthly_sales":
            return monthly_sales(purchases, run_time)
        case "country_analytics":
            return country_analytics(clients, purchases, run_time)
    raise ValueError(f"unknown mart {name!r}")


def marts(clients: DataFrame, purchases: DataFrame, run_time: datetime) -> Marts:
    """Build all four marts from stored or materialised silver tables.

    Purchases are eagerly aggregated by client and product once, and three marts reuse the result.
    Only the monthly mart scans the purchases again.
    """
    aggregates = materialize_as_table(aggregate_by_client_and_product(purchases))
    buyer_stats, product_stats = run_concurrently(
        aggregates.sparkSession,
        lambda: materialize_as_table(_rollup_by_buyer(aggregates)),
        lambda: materialize_as_table(_rollup_by_product(aggregates)),
    )
    return Marts(
        _with_spend(clients, buyer_stats, run_time),
        product_mart(product_stats, run_time),
        monthly_sales(purchases, run_time),
        country_mart(_rollup_by_country(clients, buyer_stats), run_time),
    )
