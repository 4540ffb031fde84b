"""Dashboard KPIs, updated incrementally from the client and purchase feeds.

Each batch is one incremental silver load. Its changes are merged into running totals per country
and per product. KPIs are derived from those totals, so no batch aggregates all clients or purchases.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.money import EXACT_SUM_TYPE, to_decimal, round_cents
from commerce_lake.incremental import silver_loads
from commerce_lake.incremental.silver_loads import SilverChanges
from commerce_lake.incremental.tallies import update_client_tallies
from commerce_lake.operators.keys import prune_to_load_keys, union_by_name
from commerce_lake.plans.gold import country_mart
from commerce_lake.schemas import CLIENT_FEED, PURCHASE_FEED, Table
from commerce_lake.serving.dashboard import compute_kpis, with_best_sellers
from commerce_lake.sources.loads import Load, LoadStore
from commerce_lake.streaming.runner import build_store_writer

PRODUCT_REVENUE = Table(
    "product_revenue",
    {"produit": "string", "revenue": EXACT_SUM_TYPE},
    key=("produit",),
)
KPIS = Table(
    "kpis",
    {
        "total_clients": "bigint",
        "total_achats": "bigint",
        "chiffre_affaires": "double",
        "panier_moyen": "double",
        "top_pays": "string",
        "top_produit": "string",
    },
)


def seed(
    store: LoadStore,
    raw_clients: DataFrame,
    raw_purchases: DataFrame,
    run_time: datetime,
) -> None:
    """Initialize the store from the raw exports. Do nothing if it already has a load."""
    if not store.load_numbers():
        with store.load() as load:
            changes = silver_loads.start(load, raw_clients, raw_purchases, run_time)
            _update_kpis(load, changes, run_time)


def live_kpis(
    client_feed: DataFrame,
    purchase_feed: DataFrame,
    store: LoadStore,
    run_time: datetime,
) -> DataStreamWriter:
    """Build a stream that overwrites ``KPIS`` after each batch from either feed."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        client_rows, purchase_rows = (
            batch.filter(col("feed") == feed.name).select(feed.columns)
            for feed in (CLIENT_FEED, PURCHASE_FEED)
        )
        changes = silver_loads.apply_load(load, client_rows, purchase_rows, run_time)
        _update_kpis(load, changes, run_time)

    feeds = [
        client_feed.withColumn("feed", lit(CLIENT_FEED.name)),
        purchase_feed.withColumn("feed", lit(PURCHASE_FEED.name)),
    ]
    return build_store_writer(store, union_by_name(feeds), process_batch)


def _update_products(load: Load, changes: SilverChanges) -> None:
    deltas = changes.purchases.select(
        "produit", to_decimal("montant").alias("revenue")
    ).dropna()
    existing = prune_to_load_keys(
        load.before(PRODUCT_REVENUE), deltas, PRODUCT_REVENUE.key
    )
    totals = (
        union_by_name([existing, deltas])
        .groupBy("produit")
        .agg(F.sum("revenue").alias("revenue"))
    )
    load.upsert(PRODUCT_REVENUE, totals)


def _update_kpis(load: Load, changes: SilverChanges, run_time: datetime) -> None:
    countries, _ = run_concurrently(
        load.spark,
        lambda: update_client_tallies(load, changes),
        lambda: _update_products(load, changes),
    )
    products = load.read(PRODUCT_REVENUE).withColumn(
        "revenu_total", round_cents("revenue")
    )
    kpis = compute_kpis(countries, nb_clients=col("nb_clients"))
    load.replace(
        KPIS, with_best_sellers(kpis, country_mart(countries, run_time), products)
    )
