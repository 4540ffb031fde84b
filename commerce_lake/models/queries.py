"""Run models on a data directory, including holdout actuals for evaluation where available."""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.analytics.client_value import build_buyer_profiles
from commerce_lake.models import (
    anomalies,
    forecast,
    imputation,
    next_quarter,
    recommender,
    segments,
)
from commerce_lake.plans.shop import Shop
from commerce_lake.settings import HOLDOUT_START


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five RFM segments, numbered by ascending spend."""
    shop = Shop(spark, data_dir)
    return segments.segment_buyers(
        build_buyer_profiles(shop.purchases(), shop.run_time.date())
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which buyers will purchase again next quarter and which have likely churned."""
    return next_quarter.predict_repeat_probability(
        Shop(spark, data_dir).purchases(), HOLDOUT_START
    )


def predict_client_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's next-quarter spend as a forward-looking measure of client value."""
    return next_quarter.forecast_spend(Shop(spark, data_dir).purchases(), HOLDOUT_START)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per buyer, based on similar buyers' purchases."""
    return recommender.recommend(Shop(spark, data_dir).purchases(), HOLDOUT_START)


def forecast_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per country for the next 28 days."""
    return forecast.forecast_revenue(Shop(spark, data_dir).sales(), HOLDOUT_START)


def impute_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing products on purchases so that their revenue can be attributed."""
    return imputation.impute_products(Shop(spark, data_dir).purchases(), HOLDOUT_START)


def detect_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a likely outage, promotion or data load with incorrect amounts."""
    return anomalies.detect_anomalies(Shop(spark, data_dir).sales())
