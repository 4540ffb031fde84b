"""Queries that build the silver tables and gold marts from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.plans.shop import Shop


def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client, with normalised text, parsed sign-up date and email validity flag."""
    return Shop(spark, data_dir).clients()


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid purchase by a known client, with derived calendar columns."""
    return Shop(spark, data_dir).purchases()


def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total spend, favourite product and annualised spend."""
    return Shop(spark, data_dir).client_summary()


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales, price range, distinct buyers and market share."""
    return Shop(spark, data_dir).product_analytics()


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's sales, average order value, distinct buyers and top product."""
    return Shop(spark, data_dir).monthly_sales()


def country_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's sales, revenue per buyer and conversion rate."""
    return Shop(spark, data_dir).country_analytics()
