"""Queries that replay a data directory's feeds through a streaming job and return its output.

The feeds are split into ``loads`` periods, and the streams are restarted between periods.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import PURCHASE_FIELDS
from commerce_lake.sources.scratch import new_scratch_path
from commerce_lake.streaming.jobs import LiveShop
from commerce_lake.streaming.runner import replay


def _replay_job(shop: Shop, job_name: str, loads: int) -> DataFrame:
    root = new_scratch_path(shop.spark, "streams")
    live_shop = LiveShop(
        shop, f"{root}/inbox", root, database=f"live_{uuid.uuid4().hex}"
    )
    jobs = live_shop.wire([job_name])
    feeds_by_inbox = {
        live_shop.inbox(feed): shop.read(feed) for feed in jobs[job_name].feeds
    }
    replay(shop.spark, feeds_by_inbox, live_shop.stages(jobs), loads)
    return jobs[job_name].stored()


def stream_land_feed(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Ingest the deduplicated purchase feed into bronze and return daily ingestion statistics."""
    return (
        _replay_job(Shop(spark, data_dir), "landing", loads)
        .groupBy("received_day")
        .agg(
            count("*").alias("nb_messages"),
            count_distinct("id_achat").alias("nb_purchase_ids"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def stream_clean_purchases(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Return the new, valid purchases that the feed adds to silver, with their arrival times."""
    valid_purchases = _replay_job(Shop(spark, data_dir), "cleaning", loads)
    return valid_purchases.select(*PURCHASE_FIELDS, "received_at")


def stream_daily_sales(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Return sales by country and purchase date, including purchases up to two days late."""
    return _replay_job(Shop(spark, data_dir), "daily_sales", loads)


def stream_trending_products(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Return the top five products by revenue in each seven-day sliding window."""
    return _replay_job(Shop(spark, data_dir), "trending_products", loads)


def stream_client_totals(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Return the serving table of per-client totals from the purchase feed."""
    return _replay_job(Shop(spark, data_dir), "client_totals", loads)


def stream_baskets(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Return the feed's shopping baskets, re-sessionized when purchases arrive out of order."""
    return _replay_job(Shop(spark, data_dir), "baskets", loads)


def stream_signup_purchases(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Return each new account's purchase totals from a day before to a week after its arrival."""
    return _replay_job(Shop(spark, data_dir), "first_week", loads)


def stream_kpis(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Return the KPIs after applying both feeds on top of the raw exports."""
    return _replay_job(Shop(spark, data_dir), "kpis", loads)
