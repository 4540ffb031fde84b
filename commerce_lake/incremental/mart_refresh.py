"""Incrementally refresh the stored marts from the silver loads since their last refresh.

A load affects few months, so those are recomputed from their silver partitions. The other marts are
derived from running aggregates, without rescanning stored purchases. Both approaches use the batch
definitions and match a full rebuild. A mart's first refresh is a full build.
"""

from dataclasses import replace
from datetime import datetime

from commerce_lake.incremental import tallies
from commerce_lake.incremental.silver_loads import (
    STORED_CLIENTS,
    STORED_PURCHASES,
    SilverChanges,
)
from commerce_lake.operators.id_sets import semi_join_by_id
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans import gold
from commerce_lake.schemas import (
    CLIENT_SUMMARY,
    CLIENTS,
    COUNTRY_ANALYTICS,
    MONTHLY_SALES,
    PRODUCT_ANALYTICS,
    by_range,
)
from commerce_lake.sources.loads import LoadStore, distinct_partitions

STORED_CLIENT_SUMMARY = replace(CLIENT_SUMMARY, partitioning=by_range("id_client"))
_SILVER_TABLES = (STORED_CLIENTS, STORED_PURCHASES)


def refresh_months(store: LoadStore, run_time: datetime) -> list[str]:
    """Recompute the months with new purchases from their partitions and return their labels."""
    since = store.last_written(MONTHLY_SALES)
    if since is None:
        with store.load() as load:
            load.replace(
                MONTHLY_SALES,
                gold.monthly_sales(store.read(STORED_PURCHASES), run_time),
            )
        return []
    new_purchases = store.changes_after(STORED_PURCHASES, since).dropna(
        subset="date_achat"
    )
    if months := distinct_partitions(STORED_PURCHASES, new_purchases):
        recomputed = gold.monthly_sales(store.read(STORED_PURCHASES, months), run_time)
        with store.load() as load:
            load.upsert(MONTHLY_SALES, recomputed)
    return months


def _read_silver_changes(store: LoadStore, since: int | None) -> SilverChanges | None:
    """Return new purchases and the affected clients' current rows, or None if nothing changed."""
    clients, purchases = (store.changes_after(table, since) for table in _SILVER_TABLES)
    if since is None:
        return SilverChanges(clients, purchases)
    affected_ids = union_by_name(df.select(*CLIENTS.key) for df in (clients, purchases))
    if not (partitions := distinct_partitions(STORED_CLIENTS, affected_ids)):
        return None
    affected_clients = semi_join_by_id(
        store.read(STORED_CLIENTS, partitions), affected_ids, "id_client"
    )
    return SilverChanges(affected_clients, purchases)


def refresh_clients(store: LoadStore, run_time: datetime) -> None:
    """Refresh clients with a new record or purchase. Others keep their tenure and timestamp."""
    if changes := _read_silver_changes(
        store, store.last_written(STORED_CLIENT_SUMMARY)
    ):
        with store.load() as load:
            client_product_tallies = tallies.update_client_product_tallies(
                load, changes.purchases, changes.clients
            )
            load.upsert(
                STORED_CLIENT_SUMMARY,
                gold.client_mart(changes.clients, client_product_tallies, run_time),
            )


def refresh_products(store: LoadStore, run_time: datetime) -> None:
    """Update the product aggregates and rewrite the whole mart, as every market share changes."""
    since = store.last_written(PRODUCT_ANALYTICS)
    purchases = store.changes_after(STORED_PURCHASES, since)
    if since is None or not purchases.isEmpty():
        with store.load() as load:
            tallies.update_product_tallies(load, purchases)
            product_tallies = load.read(tallies.PRODUCT_TALLIES)
            load.replace(
                PRODUCT_ANALYTICS, gold.product_mart(product_tallies, run_time)
            )


def refresh_countries(store: LoadStore, run_time: datetime) -> None:
    """Update the affected clients' aggregates and apply the deltas to their countries."""
    if changes := _read_silver_changes(store, store.last_written(COUNTRY_ANALYTICS)):
        with store.load() as load:
            country_tallies = tallies.update_client_tallies(load, changes)
            load.replace(
                COUNTRY_ANALYTICS, gold.country_mart(country_tallies, run_time)
            )


REFRESH_FUNCTIONS = {
    CLIENT_SUMMARY.name: refresh_clients,
    PRODUCT_ANALYTICS.name: refresh_products,
    MONTHLY_SALES.name: refresh_months,
    COUNTRY_ANALYTICS.name: refresh_countries,
}


def refresh_all(store: LoadStore, run_time: datetime) -> None:
    """Refresh the four marts sequentially. If interrupted, each resumes from its last refresh."""
    for refresh in REFRESH_FUNCTIONS.values():
        refresh(store, run_time)
