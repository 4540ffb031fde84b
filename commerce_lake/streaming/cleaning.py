"""Clean the streaming purchase feed and write it to silver."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from commerce_lake.concurrency import run_concurrently
from commerce_lake.incremental.silver_loads import (
    SEEN_PURCHASE_IDS,
    deduplicate_new_purchases,
)
from commerce_lake.operators.id_sets import build_id_set
from commerce_lake.operators.keys import prune_to_load_keys, union_by_name
from commerce_lake.plans import silver
from commerce_lake.schemas import (
    CLIENTS,
    FEED_METADATA_FIELDS,
    PURCHASE_FEED,
    PURCHASES,
    Table,
    by_week,
)
from commerce_lake.sources.loads import Load, LoadStore
from commerce_lake.sources.scratch import materialize
from commerce_lake.streaming.runner import build_store_writer

_ARRIVAL_PARTITIONING = by_week("received_at")

FEED_PURCHASES = Table(
    "achats",
    PURCHASES.fields | FEED_METADATA_FIELDS,
    PURCHASES.key,
    _ARRIVAL_PARTITIONING,
)
FEED_REJECTS = Table(
    "achats_rejected",
    PURCHASE_FEED.fields | {"reason": "string"},
    partitioning=_ARRIVAL_PARTITIONING,
)


def seed(store: LoadStore, raw_purchases: DataFrame) -> None:
    """Seed an empty store with the export's purchase IDs; do nothing if it already has loads."""
    if not store.load_numbers():
        with store.load() as load:
            load.append(SEEN_PURCHASE_IDS, build_id_set(raw_purchases, "id_achat"))


def clean_feed(
    feed: DataFrame, store: LoadStore, clients: DataFrame, run_time: datetime
) -> DataStreamWriter:
    """Build a stream writer that routes each row to silver, or to quarantine with a reject reason.

    Deduplication keeps the first record per ID, however late a duplicate arrives. No watermark can
    bound that state, so seen IDs are kept in a compact table instead of the streaming state store.
    """

    def clean_batch(load: Load, batch: DataFrame) -> None:
        deduped_df = deduplicate_new_purchases(load, batch)
        batch_clients = prune_to_load_keys(clients, batch, CLIENTS.key)
        checked_df = materialize(
            silver.with_reject_reason(deduped_df, batch_clients, batch)
        )
        valid_df = silver.normalize_purchases(
            checked_df.filter(isnull("reason")), run_time
        )
        duplicates_df = batch.exceptAll(checked_df.select(batch.columns))
        rejected_df = union_by_name(
            [
                checked_df.dropna(subset="reason"),
                duplicates_df.withColumn("reason", lit(silver.DUPLICATE)),
            ]
        )
        run_concurrently(
            load.spark,
            lambda: load.append(FEED_PURCHASES, valid_df),
            lambda: load.append(FEED_REJECTS, rejected_df),
            lambda: load.append(
                SEEN_PURCHASE_IDS, build_id_set(checked_df, "id_achat")
            ),
        )

    return build_store_writer(store, feed, clean_batch)
