"""KPIs and chart data for the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.aggregates import top_label_by_score
from commerce_lake.functions.money import (
    exact_sum,
    zero_if_null,
    percent,
    safe_divide,
    round_cents,
    total,
)
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans.gold import Marts
from commerce_lake.serving import listings
from commerce_lake.sources.scratch import materialize

NOT_AVAILABLE = "N/A"
KPI_COLUMNS = ("total_clients", "total_achats", "chiffre_affaires", "panier_moyen")
CHART_LENGTH = 10


def compute_kpis(client_summary: DataFrame, nb_clients: Column | int = 1) -> DataFrame:
    """Return one row with client count, purchase count, revenue and average order value.

    Revenue is the sum of the rounded client totals. For pre-aggregated input, ``nb_clients`` is
    the number of clients each row represents.
    """
    totals = client_summary.agg(
        zero_if_null(F.sum(lit(nb_clients))).alias("total_clients"),
        zero_if_null(F.sum("nb_achats")).alias("total_achats"),
        total("montant_total").alias("chiffre_affaires"),
    )
    avg_order_value = round_cents(
        zero_if_null(safe_divide("chiffre_affaires", "total_achats"))
    )
    return totals.withColumn("panier_moyen", avg_order_value)


def _best_seller(mart: DataFrame, label_col: str) -> Column:
    return mart.agg(
        coalesce(top_label_by_score(label_col, "revenu_total"), lit(NOT_AVAILABLE))
    ).scalar()


def global_kpis(
    client_summary: DataFrame,
    country_analytics: DataFrame,
    product_analytics: DataFrame,
) -> DataFrame:
    """Return the KPIs with the top country and top product by revenue."""
    return with_best_sellers(
        compute_kpis(client_summary), country_analytics, product_analytics
    )


def with_best_sellers(
    kpis: DataFrame, country_analytics: DataFrame, product_analytics: DataFrame
) -> DataFrame:
    """Add the top country and top product by revenue to the output of ``compute_kpis``."""
    return kpis.select(
        *KPI_COLUMNS,
        _best_seller(country_analytics, "pays").alias("top_pays"),
        _best_seller(product_analytics, "produit").alias("top_produit"),
    )


def _share_of_revenue(countries: DataFrame) -> Column:
    return percent("revenu_total", countries.agg(exact_sum("revenu_total")).scalar())


def country_shares(country_analytics: DataFrame) -> DataFrame:
    """Return each country's percentage of total revenue."""
    countries = materialize(country_analytics.select("pays", "revenu_total"))
    return countries.withColumn("share_pct", _share_of_revenue(countries))


def _panel(name: str, df: DataFrame, label_col: str, metric: Column) -> DataFrame:
    return df.select(
        lit(name).alias("panel"),
        col("position").cast("bigint"),
        col(label_col).alias("label"),
        metric.cast("double").alias("figure"),
    )


def snapshot(marts: Marts) -> DataFrame:
    """Return all five panels from one build of the marts, as labelled metrics in display order."""
    kpis = (
        compute_kpis(marts.client_summary)
        .unpivot([], list(KPI_COLUMNS), "name", "value")
        .withColumn("position", array_position(lit(list(KPI_COLUMNS)), col("name")))
    )
    months, countries = run_concurrently(
        kpis.sparkSession,
        lambda: listings.month_listing(marts.monthly_sales),
        lambda: listings.country_listing(marts.country_analytics),
    )
    products = listings.best_products(marts.product_analytics, limit=CHART_LENGTH)
    clients = listings.best_clients(marts.client_summary, limit=CHART_LENGTH)
    return union_by_name(
        [
            _panel("kpis", kpis, "name", col("value")),
            _panel("months", months, "annee_mois", col("revenu_total")),
            _panel("products", products, "produit", col("revenu_total")),
            _panel("countries", countries, "pays", _share_of_revenue(countries)),
            _panel("clients", clients, "nom", col("montant_total")),
        ]
    )
