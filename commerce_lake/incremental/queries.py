"""Run each incremental job in scratch storage on a directory's feeds, in ``loads`` batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, size, when

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.dates import month_label, month_number
from commerce_lake.functions.money import total
from commerce_lake.incremental import (
    compaction,
    corrections,
    history,
    mart_refresh,
    serving_sync,
    silver_loads,
)
from commerce_lake.incremental.silver_loads import STORED_CLIENTS, STORED_PURCHASES
from commerce_lake.jobs.publish import SERVED_CLIENTS
from commerce_lake.operators.keys import detect_changes, union_by_name
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import (
    CLIENT_FEED,
    CLIENT_FIELDS,
    CLIENT_SUMMARY,
    CLIENTS,
    COUNTRY_ANALYTICS,
    MARTS,
    MONTHLY_SALES,
    PRODUCT_ANALYTICS,
    PURCHASE_FEED,
    PURCHASE_FIELDS,
    PURCHASES,
    Table,
)
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.feeds import split_into_loads
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import LoadStore, partition_name

# Metrics in the combined mart output: metric name -> (data type, *column names in the marts).
_COMMON_METRICS = {
    "nb_purchases": ("bigint", "nb_achats", "nb_ventes"),
    "revenue": ("double", "montant_total", "revenu_total"),
    "mean_amount": ("double", "montant_moyen", "prix_moyen", "panier_moyen"),
    "min_amount": ("double", "montant_min", "prix_min"),
    "max_amount": ("double", "montant_max", "prix_max"),
    "first_purchase": ("timestamp_ntz", "premier_achat", "premiere_vente"),
    "last_purchase": ("timestamp_ntz", "dernier_achat", "derniere_vente"),
    "nb_buyers": ("bigint", "nb_clients_uniques", "nb_clients_actifs"),
    "nb_clients": ("bigint", "nb_clients_total"),
    "best_product": ("string", "produit_favori", "top_produit"),
    "client_value": ("double", "valeur_client", "revenu_par_client"),
    "pct": ("double", "part_marche_pct", "taux_conversion_pct"),
}


def _create_store_with_silver(shop: Shop) -> LoadStore:
    store = LoadStore.scratch(shop.spark)
    with store.load() as load:
        silver_loads.start(
            load, shop.raw_clients(), shop.raw_purchases(), shop.run_time
        )
    return store


def _ingest_feeds(shop: Shop, store: LoadStore, loads: int) -> None:
    feeds = [shop.read(CLIENT_FEED), shop.read(PURCHASE_FEED)]
    for client_rows, purchase_rows in split_into_loads(feeds, loads):
        with store.load() as load:
            silver_loads.apply_load(load, client_rows, purchase_rows, shop.run_time)


def upsert_clients(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Upsert the feed and return silver clients labeled as inserted, updated or unchanged."""
    shop = Shop(spark, data_dir)
    store = LoadStore.scratch(spark)
    with store.load() as load:
        silver_loads.bootstrap_clients(load, shop.raw_clients(), shop.run_time)
    initial_clients = store.read(STORED_CLIENTS)
    for (feed_rows,) in split_into_loads([shop.read(CLIENT_FEED)], loads):
        with store.load() as load:
            silver_loads.merge_clients(load, feed_rows, shop.run_time)
    action = (
        when(col("old").isNull(), "inserted")
        .when(size("changed") > 0, "updated")
        .otherwise("unchanged")
    )
    compared = detect_changes(
        store.read(STORED_CLIENTS),
        initial_clients,
        CLIENTS.key,
        history.TRACKED_COLUMNS,
    )
    return compared.select(*CLIENT_FIELDS, "is_email_valid", action.alias("action"))


def append_purchases(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Ingest both feeds and return silver purchases with their origin: stored, recovered or feed."""
    shop = Shop(spark, data_dir)
    store = _create_store_with_silver(shop)
    _ingest_feeds(shop, store, loads)
    return store.read(STORED_PURCHASES).select(*PURCHASE_FIELDS, "origin")


def merge_purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest feed record per purchase into silver and return the change log."""
    shop = Shop(spark, data_dir)
    store = LoadStore.scratch(spark)
    with store.load() as load:
        load.replace(PURCHASES, shop.purchases())
    clients = union_by_name([shop.raw_clients(), shop.read(CLIENT_FEED)])
    with store.load() as load:
        corrections.apply_corrections(
            load, shop.read(PURCHASE_FEED), clients, shop.run_time
        )
    return store.read(corrections.CHANGE_LOG)


def client_history(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Return the SCD Type 2 client history with each version's validity period."""
    shop = Shop(spark, data_dir)
    store = LoadStore.scratch(spark)
    with store.load() as load:
        history.start(load, shop.clients())
    for (feed_rows,) in split_into_loads([shop.read(CLIENT_FEED)], loads):
        with store.load() as load:
            history.apply_scd2_changes(load, feed_rows, shop.run_time)
    return store.read(history.CLIENT_HISTORY).drop("feed_id")


def country_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by client country at purchase time, unaffected by later changes."""
    shop = Shop(spark, data_dir)
    purchases = silver_loads.rebuild_purchases(
        shop.raw_purchases(), shop.read(PURCHASE_FEED), shop.run_time
    )
    return history.compute_country_revenue_as_of(
        purchases, client_history(spark, data_dir, loads=1)
    )


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, loads: int = 1
) -> DataFrame:
    """Ingest the feeds and return the monthly sales mart, flagging the recomputed months."""
    shop = Shop(spark, data_dir)
    store = _create_store_with_silver(shop)
    mart_refresh.refresh_months(store, shop.run_time)
    _ingest_feeds(shop, store, loads)
    refreshed_months = mart_refresh.refresh_months(store, shop.run_time)
    is_refreshed = col("annee_mois").isin(refreshed_months)
    return (
        store.read(MONTHLY_SALES)
        .drop("processed_at")
        .withColumn("refreshed", is_refreshed)
    )


def _build_refreshed_mart(shop: Shop, mart: Table, loads: int) -> DataFrame:
    store = _create_store_with_silver(shop)
    refresh = mart_refresh.REFRESH_FUNCTIONS[mart.name]
    refresh(store, shop.run_time)
    _ingest_feeds(shop, store, loads)
    refresh(store, shop.run_time)
    return store.read(mart)


def refresh_client_summary(
    spark: SparkSession, data_dir: str, loads: int = 1
) -> DataFrame:
    """Ingest the feeds and return the client mart, recomputing only the affected clients."""
    return _build_refreshed_mart(Shop(spark, data_dir), CLIENT_SUMMARY, loads)


def refresh_product_analytics(
    spark: SparkSession, data_dir: str, loads: int = 1
) -> DataFrame:
    """Ingest the feeds and return the product mart, refreshed from running aggregates."""
    return _build_refreshed_mart(Shop(spark, data_dir), PRODUCT_ANALYTICS, loads)


def refresh_country_analytics(
    spark: SparkSession, data_dir: str, loads: int = 1
) -> DataFrame:
    """Ingest the feeds and return the country mart, counting clients in their current country."""
    return _build_refreshed_mart(Shop(spark, data_dir), COUNTRY_ANALYTICS, loads)


def sync_serving_clients(
    spark: SparkSession, data_dir: str, loads: int = 1
) -> DataFrame:
    """Ingest the feeds and return the rows synced to the serving table with their changed fields."""
    shop = Shop(spark, data_dir)
    database = ServingDatabase.scratch(spark)
    store = _create_store_with_silver(shop)
    mart_refresh.refresh_clients(store, shop.run_time)
    initial_summary = store.read(CLIENT_SUMMARY)
    published_load_no = store.last_written(CLIENT_SUMMARY)
    run_concurrently(
        spark,
        lambda: database.replace(SERVED_CLIENTS, initial_summary),
        lambda: _ingest_feeds(shop, store, loads),
    )
    mart_refresh.refresh_clients(store, shop.run_time)
    return serving_sync.sync_clients(
        database, serving_sync.read_refreshed_clients(store, published_load_no)
    )


def refresh_marts_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply client changes and purchase corrections, then return the union of all four marts."""
    shop = Shop(spark, data_dir)
    store = LoadStore.scratch(spark)
    with store.load() as load:
        run_concurrently(
            spark,
            lambda: silver_loads.bootstrap_clients(
                load, shop.raw_clients(), shop.run_time
            ),
            lambda: load.replace(PURCHASES, shop.purchases()),
        )
    corrections.refresh_marts(store, shop.run_time)
    with store.load() as load:
        silver_loads.merge_clients(load, shop.read(CLIENT_FEED), shop.run_time)
        corrections.apply_corrections(
            load, shop.read(PURCHASE_FEED), load.read(STORED_CLIENTS), shop.run_time
        )
    corrections.refresh_marts(store, shop.run_time)
    return union_by_name(
        store.read(mart).selectExpr(
            f"'{mart.name}' AS table_name",
            f"string({mart.key[0]}) AS mart_key",
            *(
                f"CAST({mart.one_of(*column_names) or 'NULL'} AS {data_type}) AS {metric}"
                for metric, (data_type, *column_names) in _COMMON_METRICS.items()
            ),
        )
        for mart in MARTS
    )


def compact_purchases(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Compact small files in silver and return purchase metrics and file counts per month."""
    shop = Shop(spark, data_dir)
    store = _create_store_with_silver(shop)
    _ingest_feeds(shop, store, loads)
    file_counts = compaction.compact(store, STORED_PURCHASES).file_counts
    file_counts_df = literal_table(
        spark, file_counts, "part string, files_before bigint, files_after bigint"
    )
    return (
        store.read(STORED_PURCHASES)
        .groupBy(
            partition_name(STORED_PURCHASES).alias("part"),
            month_label(month_number("date_achat")).alias("annee_mois"),
        )
        .agg(
            count("*").alias("nb_purchases"),
            count_distinct("id_client").alias("nb_buyers"),
            total("montant").alias("revenue"),
        )
        .join(file_counts_df, "part")
        .drop("part")
    )
