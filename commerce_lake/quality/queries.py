"""Queries that build the data quality reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.concurrency import run_concurrently
from commerce_lake.jobs.layers import store_silver
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans import gold
from commerce_lake.plans.shop import Shop
from commerce_lake.quality import profiles, rejects, repairs, suspects
from commerce_lake.schemas import (
    CLIENT_FEED,
    CLIENTS,
    PURCHASE_FEED,
    PURCHASES,
    SOURCE_LINES,
)
from commerce_lake.sources import csv_files
from commerce_lake.sources.lake import Lake


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows rejected by each cleaning rule and the rows kept."""
    shop = Shop(spark, data_dir)
    return rejects.outcome_counts(shop.raw_clients(), shop.raw_purchases())


def quarantine_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected purchase rows to quarantine, unmodified, so that they can be repaired."""
    shop = Shop(spark, data_dir)
    rejected = rejects.rejected_purchases(shop.raw_purchases(), shop.raw_clients())
    return Lake.scratch(spark).quarantine.write(rejects.REJECTED_PURCHASES, rejected)


def repair_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse purchases with fallback formats and return those added to silver or given a date."""
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    raw_clients = shop.raw_clients()
    raw_purchases = shop.raw_purchases()
    rejected = rejects.rejected_purchases(raw_purchases, raw_clients)
    run_concurrently(
        spark,
        lambda: store_silver(lake, raw_clients, raw_purchases, shop.run_time),
        lambda: lake.quarantine.write(rejects.REJECTED_PURCHASES, rejected),
    )
    return repairs.repair(lake, raw_purchases, shop.run_time).select(
        "id_achat", "action", "id_client", "date_achat", "montant", "produit"
    )


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost revenue per unknown client id and flag late-arriving clients."""
    shop = Shop(spark, data_dir)
    return rejects.unknown_clients(
        shop.raw_purchases(), shop.raw_clients(), shop.read(CLIENT_FEED)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in both exports, distinguishing exact duplicates from conflicting rows."""
    shop = Shop(spark, data_dir)
    exports = ((shop.raw_clients(), CLIENTS), (shop.raw_purchases(), PURCHASES))
    return union_by_name(
        rejects.find_duplicate_keys(raw_df, table) for raw_df, table in exports
    )


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's revenue with silver to explain why the totals differ."""
    shop = Shop(spark, data_dir)
    clients, purchases = shop.silver_once()
    return rejects.reconcile(
        clients, purchases, gold.marts(clients, purchases, shop.run_time)
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both exports before cleaning."""
    shop = Shop(spark, data_dir)
    exports = ((shop.raw_clients(), CLIENTS), (shop.raw_purchases(), PURCHASES))
    return union_by_name(
        profiles.column_profiles(raw_df, table.name) for raw_df, table in exports
    )


def infer_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to detect schema drift."""
    lines = csv_files.archived_data_lines(Shop(spark, data_dir).read(SOURCE_LINES))
    return profiles.inferred_types(csv_files.parse_lines(lines), "file_no")


def email_domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many clients have valid and shared addresses in each email domain."""
    return profiles.email_domains(Shop(spark, data_dir).clients())


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchase feed's redeliveries and latency, for tuning streaming thresholds."""
    return profiles.feed_delivery_stats(Shop(spark, data_dir).read(PURCHASE_FEED))


def implausible_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose date suggests a clock error or an incorrect sign-up date."""
    shop = Shop(spark, data_dir)
    return suspects.implausible_dates(shop.sales(), shop.run_time)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were probably charged twice, under different ids, within a minute."""
    return suspects.duplicate_charges(Shop(spark, data_dir).purchases())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far from the product's typical price, such as from a misplaced decimal point."""
    return suspects.price_outliers(Shop(spark, data_dir).purchases())


def product_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt product names, with the intended name and the misattributed revenue."""
    return suspects.misspelt_products(Shop(spark, data_dir).purchases())
