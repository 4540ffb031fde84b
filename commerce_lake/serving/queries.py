"""Serving-layer queries over a data directory, defaulting to the dashboard's parameters."""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import API_REQUESTS
from commerce_lake.serving import dashboard, listings, requests


def list_clients(
    spark: SparkSession,
    data_dir: str,
    pays: str | None = "Valdorie",
    page: int = 2,
    page_size: int = listings.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a country's clients by descending spend, with the total match count."""
    shop = Shop(spark, data_dir)
    clients = shop.client_summary_of(pays) if pays else shop.client_summary()
    return listings.client_page(clients, page, page_size, pays)


def top_clients(
    spark: SparkSession, data_dir: str, limit: int = listings.DEFAULT_TOP_CLIENTS
) -> DataFrame:
    """Return the top clients by total spend and by purchase count."""
    clients = Shop(spark, data_dir).client_summary()
    return listings.best_clients(clients, ["montant_total", "nb_achats"], limit)


def preview_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the client mart, with its row count."""
    return listings.preview(Shop(spark, data_dir).client_summary())


def list_products(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "revenu_total",
    sort_order: str = "desc",
) -> DataFrame:
    """Return all products with their metrics, sorted by descending revenue by default."""
    return listings.product_listing(
        Shop(spark, data_dir).product_analytics(), sort_by, sort_order
    )


def top_products(
    spark: SparkSession, data_dir: str, limit: int = listings.DEFAULT_TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue, by sales count and by distinct buyers."""
    metrics = ["revenu_total", "nb_ventes", "nb_clients_uniques"]
    return listings.best_products(
        Shop(spark, data_dir).product_analytics(), metrics, limit
    )


def sales_by_month(
    spark: SparkSession, data_dir: str, sort_order: str = "asc"
) -> DataFrame:
    """Return the monthly sales series, sorted and numbered by month."""
    return listings.month_listing(Shop(spark, data_dir).monthly_sales(), sort_order)


def sales_by_country(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "revenu_total",
    sort_order: str = "desc",
) -> DataFrame:
    """Return sales per country, sorted by descending revenue by default."""
    return listings.country_listing(
        Shop(spark, data_dir).country_analytics(), sort_by, sort_order
    )


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a KPI row: clients, purchases, revenue, average order value, top country and product."""
    marts = Shop(spark, data_dir).marts()
    return dashboard.global_kpis(
        marts.client_summary, marts.country_analytics, marts.product_analytics
    )


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's percentage of revenue, for the dashboard's pie chart."""
    return dashboard.country_shares(Shop(spark, data_dir).country_analytics())


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard panels from one build of the marts, so that they are consistent."""
    return dashboard.snapshot(Shop(spark, data_dir).marts())


def response_model_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that would fail strict response validation, with each missing field."""
    return listings.missing_required_fields(Shop(spark, data_dir).client_summary())


def get_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged single-client request."""
    shop = Shop(spark, data_dir)
    return requests.client_lookup_responses(
        shop.read(API_REQUESTS), shop.client_summary()
    )


def answer_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page for each logged client list request, applying its filter and sort order."""
    shop = Shop(spark, data_dir)
    return requests.client_page_responses(
        shop.read(API_REQUESTS), shop.client_summary()
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status and response row counts of each logged request."""
    shop = Shop(spark, data_dir)
    return requests.response_envelopes(shop.read(API_REQUESTS), shop.marts())
