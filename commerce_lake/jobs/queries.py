"""Run each batch job on a data directory, writing to scratch storage and returning a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_filter, size

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.money import total
from commerce_lake.jobs import erasure, layers, layout, publish, sampling, snapshots
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import CLIENT_SUMMARY, ERASURE_REQUESTS
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.documents import read_documents, write_documents
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.scratch import materialize, new_scratch_path


def _create_lake_with_silver(shop: Shop) -> Lake:
    lake = Lake.scratch(shop.spark)
    layers.store_silver(lake, shop.raw_clients(), shop.raw_purchases(), shop.run_time)
    return lake


def _create_lake_with_gold(shop: Shop) -> Lake:
    lake = _create_lake_with_silver(shop)
    layers.store_gold(lake, shop.run_time)
    return lake


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables and report their row counts before and after cleaning."""
    shop = Shop(spark, data_dir)
    return layers.build_silver_report(
        _create_lake_with_silver(shop), shop.raw_clients(), shop.raw_purchases()
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four marts and report the row count, purchase count and revenue of each."""
    return layers.build_gold_report(_create_lake_with_gold(Shop(spark, data_dir)))


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and report each serving table's inserted and actual row counts."""
    lake = _create_lake_with_gold(Shop(spark, data_dir))
    return publish.publish_marts(lake, ServingDatabase.scratch(spark)).drop(
        *publish.RUN_DETAILS
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and return the row count of every table in the serving database."""
    database = ServingDatabase.scratch(spark)
    publish.publish_marts(_create_lake_with_gold(Shop(spark, data_dir)), database)
    return database.table_counts()


def export_client_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the client mart as JSON and read it back to show that no fields were dropped."""
    output_dir = new_scratch_path(spark, "documents")
    write_documents(CLIENT_SUMMARY, Shop(spark, data_dir).client_summary(), output_dir)
    return read_documents(spark, CLIENT_SUMMARY, output_dir).select(
        "id_client",
        "nom",
        "montant_total",
        "valeur_client",
        col("members")["dernier_achat"].alias("dernier_achat"),
        size("members").alias("nb_members"),
        size(map_filter("members", lambda _, value: value.isNull())).alias("nb_nulls"),
    )


def layout_serving_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the client mart partitioned by country and sorted by spend, and report spend ranges."""
    output_dir = new_scratch_path(spark, "layout")
    layout.write_by_country(Shop(spark, data_dir).client_summary(), output_dir)
    return (
        layout.read_all(spark, output_dir)
        .groupBy("pays")
        .agg(
            count("*").alias("nb_clients"),
            F.min("montant_total").alias("min_spend"),
            F.max("montant_total").alias("max_spend"),
            total("montant_total").alias("revenue"),
        )
    )


def sample_clients(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write a 10% sample of each country's clients with their purchases, and report coverage."""
    shop = Shop(spark, data_dir)
    target = Lake.scratch(spark).silver
    flagged_clients, purchases = run_concurrently(
        spark,
        lambda: sampling.draw_stratified_sample(shop.clients(), seed=seed),
        lambda: materialize(shop.purchases()),
    )
    sampling.store_sample(target, flagged_clients, purchases)
    return sampling.compute_sample_coverage(target, flagged_clients, purchases)


def erase_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to silver, gold and serving, and report the changes per table."""
    shop = Shop(spark, data_dir)
    database = ServingDatabase.scratch(spark)
    lake = _create_lake_with_gold(shop)
    publish.publish_marts(lake, database)
    hashes_before = erasure.snapshot_row_hashes(lake, database)
    erasure.erase(lake, database, shop.read(ERASURE_REQUESTS), shop.run_time)
    return erasure.build_erasure_report(lake, database, hashes_before)


def backfill_client_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of each client's spend, favourite product and yearly value."""
    shop = Shop(spark, data_dir)
    return snapshots.backfill(_create_lake_with_silver(shop), shop.run_time)
