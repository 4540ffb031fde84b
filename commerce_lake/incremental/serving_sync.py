"""Incrementally sync the serving table, publishing only clients whose served fields changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, when

from commerce_lake.incremental.mart_refresh import STORED_CLIENT_SUMMARY
from commerce_lake.jobs.publish import SERVED_CLIENTS, SERVING_TABLES
from commerce_lake.operators.id_sets import semi_join_by_id
from commerce_lake.operators.keys import detect_changes
from commerce_lake.schemas import CLIENT_SUMMARY, MARTS
from commerce_lake.serving.listings import CLIENT_RESPONSE_FIELDS
from commerce_lake.sources.catalog import BuildInfo, ServingDatabase
from commerce_lake.sources.loads import LoadStore, distinct_partitions
from commerce_lake.sources.scratch import materialize


def sync_clients(
    database: ServingDatabase, client_summary: DataFrame, build: BuildInfo | None = None
) -> DataFrame:
    """Upsert the given clients that are new or differ in a served field and return the changes."""
    published = database.store(SERVED_CLIENTS).read(SERVED_CLIENTS)
    existing = semi_join_by_id(published, client_summary, "id_client")
    value_fields = [
        field for field in CLIENT_RESPONSE_FIELDS if field not in SERVED_CLIENTS.key
    ]
    is_new = col("old").isNull()
    changes = materialize(
        detect_changes(
            client_summary, existing, SERVED_CLIENTS.key, value_fields
        ).filter(is_new | (size("changed") > 0))
    )
    database.upsert(SERVED_CLIENTS, changes, build)
    return changes.select(
        "id_client",
        when(is_new, "insert").otherwise("update").alias("action"),
        array_join("changed", ",").alias("changed_fields"),
        col("old.montant_total").alias("old_total"),
        col("montant_total").alias("new_total"),
    )


def read_refreshed_clients(store: LoadStore, since: int | None) -> DataFrame:
    """Return the client mart rows written after load ``since``, or all rows if it is None."""
    changes = store.changes_after(STORED_CLIENT_SUMMARY, since)
    if since is None:
        return changes
    partition_rows = store.read(
        STORED_CLIENT_SUMMARY, distinct_partitions(STORED_CLIENT_SUMMARY, changes)
    )
    return semi_join_by_id(partition_rows, changes, "id_client")


def sync_marts(database: ServingDatabase, store: LoadStore) -> DataFrame:
    """Publish the marts: overwrite the three small ones and sync the client mart incrementally."""
    build = BuildInfo(f"{store.root}#{store.load_numbers()[-1]}")
    root, _, load_no = (
        database.build_of(SERVED_CLIENTS) or BuildInfo("")
    ).name.rpartition("#")
    for mart, serving_table in zip(MARTS, SERVING_TABLES):
        if mart != CLIENT_SUMMARY:
            database.replace(serving_table, store.read(mart), build)
    since = int(load_no) if root == store.root else None
    return sync_clients(database, read_refreshed_clients(store, since), build)
