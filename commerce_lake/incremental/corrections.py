"""Apply the purchase feed as corrections: the latest record per id inserts, updates or deletes it.

``silver_loads`` keeps the first record per id instead. A store must use only one of these policies.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.dates import month_label, month_number
from commerce_lake.incremental import tallies
from commerce_lake.incremental.mart_refresh import STORED_CLIENT_SUMMARY
from commerce_lake.incremental.silver_loads import (
    STORED_CLIENTS,
    SilverChanges,
    get_latest_unapplied_rows,
)
from commerce_lake.operators.id_sets import semi_join_by_id
from commerce_lake.operators.keys import union_by_name
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.plans import gold, silver
from commerce_lake.schemas import (
    CLIENTS,
    COUNTRY_ANALYTICS,
    FEED_METADATA_FIELDS,
    MONTHLY_SALES,
    PRODUCT_ANALYTICS,
    PURCHASES,
    Table,
)
from commerce_lake.sources.loads import Load, LoadStore
from commerce_lake.sources.scratch import materialize, materialize_as_table

_VALUE_COLUMNS = ("id_client", "date_achat", "montant", "produit")

CHANGE_LOG = Table(
    "achats_changes",
    {"id_achat": "bigint", "action": "string"}
    | {column: PURCHASES.fields[column] for column in _VALUE_COLUMNS}
    | {"old_montant": "double"},
)
# Includes deleted ids so that replaying an old load cannot reinsert them.
LAST_APPLIED = Table(
    "achats_last_applied", {"id_achat": "bigint"} | FEED_METADATA_FIELDS, PURCHASES.key
)
# Before and after images of each changed purchase, used to find the mart rows to recompute.
AFFECTED_PURCHASES = Table(
    "achats_touched", {column: PURCHASES.fields[column] for column in _VALUE_COLUMNS}
)


def apply_corrections(
    load: Load, feed_rows: DataFrame, clients: DataFrame, run_time: datetime
) -> None:
    """Merge corrections into the stored purchases and record them in the change log.

    A correction with an invalid amount or an unknown client deletes the stored purchase.
    """
    keyed_rows = feed_rows.dropna(subset="id_achat")
    latest = get_latest_unapplied_rows(
        keyed_rows, load.before(LAST_APPLIED), PURCHASES.key
    )
    buyers = semi_join_by_id(clients, keyed_rows, "id_client")
    validated = silver.with_reject_reason(latest, buyers, keyed_rows)
    stored = semi_join_by_id(load.before(PURCHASES), keyed_rows, "id_achat").select(
        "id_achat", struct(*_VALUE_COLUMNS).alias("old")
    )
    is_valid = col("reason").isNull()
    old_values = col("old")
    action = (
        when(old_values.isNull(), when(is_valid, "inserted"))
        .when(~is_valid, "deleted")
        .when(struct(*_VALUE_COLUMNS) != old_values, "updated")
    )
    compared = materialize_as_table(
        silver.normalize_purchases(validated, run_time)
        .join(stored, "id_achat", "left")
        .withColumns({"action": action, "old_montant": old_values["montant"]})
        .withColumns({column: when(is_valid, col(column)) for column in _VALUE_COLUMNS})
    )
    changes = compared.dropna(subset="action")
    change_images = changes.select(inline(array(old_values, struct(*_VALUE_COLUMNS))))
    run_concurrently(
        load.spark,
        lambda: load.upsert(PURCHASES, changes, delete_if=~is_valid),
        lambda: load.append(CHANGE_LOG, changes),
        lambda: load.append(AFFECTED_PURCHASES, change_images.dropna(subset="montant")),
        lambda: load.upsert(LAST_APPLIED, compared),
    )


def refresh_marts(store: LoadStore, run_time: datetime) -> None:
    """Refresh all four marts with the corrections and client changes since the last refresh.

    Min, max and distinct buyer counts cannot be retracted incrementally, so the old and new client,
    product and month of each changed purchase are recomputed from silver. Countries are updated
    from their clients' deltas. Rows that a full rebuild would not produce are deleted. The first
    refresh is a full build, and the four marts are always updated together.
    """
    since = store.last_written(COUNTRY_ANALYTICS)
    purchases = store.read(PURCHASES)
    affected_purchases = (
        purchases if since is None else store.changes_after(AFFECTED_PURCHASES, since)
    )
    client_ids = None
    if since is not None:
        changes = (store.changes_after(STORED_CLIENTS, since), affected_purchases)
        client_ids = materialize(
            union_by_name(df.select(*CLIENTS.key) for df in changes).distinct()
        )
        if client_ids.isEmpty():
            return
    with store.load() as load:
        run_concurrently(
            store.spark,
            lambda: _recompute_clients(load, purchases, client_ids, run_time),
            lambda: _recompute_products(load, purchases, affected_purchases, run_time),
            lambda: _recompute_months(load, purchases, affected_purchases, run_time),
        )


def _recompute_clients(
    load: Load, purchases: DataFrame, client_ids: DataFrame | None, run_time: datetime
) -> None:
    if client_ids is None:
        clients = load.before(STORED_CLIENTS)
        client_purchases = purchases
    else:
        clients = semi_join_by_id(
            load.near(STORED_CLIENTS, client_ids), client_ids, "id_client"
        )
        client_purchases = silver.join_clients(purchases, client_ids, "left_semi")
    load.upsert(
        STORED_CLIENT_SUMMARY, gold.client_summary(clients, client_purchases, run_time)
    )
    country_tallies = tallies.update_client_tallies(
        load, SilverChanges(clients, client_purchases), afresh=True
    )
    load.replace(COUNTRY_ANALYTICS, gold.country_mart(country_tallies, run_time))


def _recompute_products(
    load: Load, purchases: DataFrame, affected_purchases: DataFrame, run_time: datetime
) -> None:
    product_names = materialize_as_table(
        affected_purchases.select("produit").dropna().distinct()
    )
    product_purchases = salted_lookup(
        purchases, product_names, ["produit"], "left_semi", spread_by="id_achat"
    )
    load.restate(
        tallies.PRODUCT_TALLIES,
        gold.aggregate_by_product(product_purchases),
        instead_of=product_names,
    )
    load.replace(
        PRODUCT_ANALYTICS,
        gold.product_mart(load.read(tallies.PRODUCT_TALLIES), run_time),
    )


def _recompute_months(
    load: Load, purchases: DataFrame, affected_purchases: DataFrame, run_time: datetime
) -> None:
    month = month_number("date_achat").alias("month")
    months = materialize(affected_purchases.select(month).dropna().distinct())
    # Safe to collect: the number of distinct months is small.
    month_purchases = purchases.filter(
        month.isin([month_no for (month_no,) in months.collect()])
    )
    month_labels = months.select(month_label(col("month")).alias("annee_mois"))
    load.restate(
        MONTHLY_SALES,
        gold.monthly_sales(month_purchases, run_time),
        instead_of=month_labels,
    )
