"""Query entry points that run the sales analytics against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.analytics import (
    affinity,
    baskets,
    client_value,
    estimates,
    lifecycle,
    trends,
)
from commerce_lake.plans.shop import Shop
from commerce_lake.sources.lake import Lake


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, revenue share and rank for each product."""
    return trends.aggregate_product_monthly_sales(Shop(spark, data_dir).purchases())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth and year-to-date revenue by country."""
    return trends.compute_country_growth(Shop(spark, data_dir).sales())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue change to dropped products, volume, mix, price and new products."""
    return trends.compute_revenue_bridge(Shop(spark, data_dir).purchases())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue by country, with 7- and 28-day moving averages."""
    return trends.compute_daily_trend(Shop(spark, data_dir).sales())


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by weekday and hour of day."""
    return trends.aggregate_weekday_hour_sales(Shop(spark, data_dir).purchases())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a country, product and month cube with precomputed buyer counts for drill-down."""
    return trends.cube(Shop(spark, data_dir).sales())


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five products by revenue, with their local affinity."""
    return trends.get_top_products_by_country(Shop(spark, data_dir).sales())


def shopping_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize purchases into baskets, splitting on gaps longer than 30 minutes."""
    return baskets.baskets(Shop(spark, data_dir).purchases())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent basket itemsets of two to four products as bundle candidates."""
    return baskets.find_frequent_itemsets(Shop(spark, data_dir).purchases())


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same clients as cross-sell candidates."""
    return affinity.compute_product_pair_metrics(Shop(spark, data_dir).purchases())


def next_product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-product probabilities and the mean time between the two purchases."""
    return affinity.compute_product_transitions(Shop(spark, data_dir).purchases())


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the purchase transition graph."""
    return affinity.compute_product_pagerank(next_product_transitions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative revenue per client for each monthly sign-up cohort."""
    shop = Shop(spark, data_dir)
    return lifecycle.compute_cohort_retention(shop.clients(), shop.sales())


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel from sign-up to first and repeat purchase, with time to conversion."""
    shop = Shop(spark, data_dir)
    return lifecycle.compute_conversion_funnel(shop.clients(), shop.sales())


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's purchase gap statistics, flagging inactivity above the maximum."""
    shop = Shop(spark, data_dir)
    return lifecycle.compute_purchase_intervals(shop.purchases(), shop.run_time.date())


def monthly_buyer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, retained, returned and lapsed buyers."""
    return lifecycle.compute_buyer_flows(Shop(spark, data_dir).purchases())


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling daily, weekly and monthly active buyers, with stickiness (DAU/MAU)."""
    return lifecycle.count_rolling_active_buyers(Shop(spark, data_dir).purchases())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores for campaign targeting."""
    shop = Shop(spark, data_dir)
    return client_value.compute_rfm_scores(shop.purchases(), shop.run_time.date())


def client_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying client's ABC (Pareto) class, based on cumulative revenue share."""
    return client_value.assign_abc_classes(Shop(spark, data_dir).client_summary())


def trailing_client_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time client spend for each purchase, without leaking future data."""
    return client_value.compute_trailing_spend(Shop(spark, data_dir).purchases())


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per product and month, then roll them up to estimate distinct buyers."""
    sketches = estimates.buyer_sketches(Shop(spark, data_dir).purchases())
    stored_sketches = Lake.scratch(spark).gold.write(estimates.BUYER_SKETCHES, sketches)
    return estimates.estimate_distinct_buyers(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles by country, to show spread that the mean does not."""
    return estimates.estimate_amount_quantiles(Shop(spark, data_dir).sales())


def approx_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (marketplace and reseller accounts) without exact per-client counts."""
    return estimates.find_frequent_buyers(Shop(spark, data_dir).purchases())
