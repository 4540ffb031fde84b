"""Incrementally load the feeds into silver, always matching the result of a full rebuild.

Clients are deduplicated to the latest record. Purchases are deduplicated to the first record, even
if it was rejected, so a load fails if it contains an earlier record of a purchase already ingested
from the feed. Loads are idempotent.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, isnull, lit, struct

from commerce_lake.concurrency import run_concurrently
from commerce_lake.operators.id_sets import (
    ID_SET_FIELDS,
    build_id_set,
    keep_first_by_id,
    anti_join_id_set,
    semi_join_by_id,
)
from commerce_lake.operators.keys import (
    keep_first,
    keep_last,
    lookup,
    prune_to_load_keys,
    filter_new_rows,
    union_by_name,
    semi_join,
)
from commerce_lake.plans import silver
from commerce_lake.schemas import (
    CLIENTS,
    FEED_ORDER,
    FEED_METADATA_FIELDS,
    PURCHASE_FIELDS,
    PURCHASES,
    Table,
    by_month,
    by_range,
    by_week,
)
from commerce_lake.sources.loads import Load, distinct_partitions
from commerce_lake.sources.scratch import materialize_as_table

# Purchase origins: the initial export, an export orphan whose client arrived later, or the feed.
STORED = "stored"
RECOVERED = "recovered"
FEED = "feed"

# Clients from the initial export have null feed metadata.
STORED_CLIENTS = Table(
    "clients", CLIENTS.fields | FEED_METADATA_FIELDS, CLIENTS.key, by_range("id_client")
)
STORED_PURCHASES = Table(
    "achats",
    PURCHASES.fields | {"origin": "string"},
    PURCHASES.key,
    by_month("date_achat"),
)
# Raw first records rejected at ingestion. Orphans are reprocessed when their client arrives.
QUARANTINED_PURCHASES = Table(
    "achats_set_aside",
    PURCHASE_FIELDS | {"origin": "string", "reason": "string"},
    partitioning=by_range("id_client"),
)
# Every purchase id received, whether accepted or rejected.
SEEN_PURCHASE_IDS = Table("achats_ids", ID_SET_FIELDS, partitioning=by_range("word"))
# Metadata of the feed message that first introduced each purchase id.
FIRST_MESSAGES = Table(
    "achats_first_messages",
    {"id_achat": "bigint"} | FEED_METADATA_FIELDS,
    partitioning=by_week("received_at"),
)


class OutOfOrderError(ValueError):
    """Raised before a load commits if a later record of the same purchase is already stored."""


class SilverChanges(NamedTuple):
    """The clients written and the purchases appended by a load."""

    clients: DataFrame
    purchases: DataFrame


def get_latest_unapplied_rows(
    feed_rows: DataFrame, stored: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return the latest feed row per key, unless that row or a later one was already applied."""
    feed_position = struct(*FEED_ORDER)
    applied_position = col("applied")
    stored_positions = prune_to_load_keys(stored, feed_rows, key).select(
        *key, feed_position.alias("applied")
    )
    latest = lookup(keep_last(feed_rows, key, FEED_ORDER), stored_positions, key)
    return latest.filter(
        applied_position["feed_id"].isNull() | (feed_position > applied_position)
    ).drop("applied")


def deduplicate_new_purchases(load: Load, feed_rows: DataFrame) -> DataFrame:
    """Return the first feed row for each purchase id not seen in an earlier load.

    Records their feed metadata and raises ``OutOfOrderError`` if a row precedes the one recorded.
    """
    first_rows = materialize_as_table(keep_first(feed_rows, PURCHASES.key, FEED_ORDER))
    seen_ids = load.near(SEEN_PURCHASE_IDS, build_id_set(first_rows, "id_achat"))
    new_purchases = materialize_as_table(
        anti_join_id_set(first_rows, seen_ids, "id_achat")
    )
    run_concurrently(
        load.spark,
        lambda: _validate_feed_order(load, first_rows),
        lambda: load.append(FIRST_MESSAGES, new_purchases),
    )
    return new_purchases


def _validate_feed_order(load: Load, first_rows: DataFrame) -> None:
    stored_weeks = load.parts(FIRST_MESSAGES)
    if not stored_weeks or not (
        incoming_weeks := distinct_partitions(FIRST_MESSAGES, first_rows)
    ):
        return
    recent_messages = load.before(
        FIRST_MESSAGES, [week for week in stored_weeks if week >= incoming_weeks[0]]
    )
    feed_position = struct(*FEED_ORDER)
    stored_positions = recent_messages.select("id_achat", feed_position.alias("taken"))
    duplicates = lookup(first_rows, stored_positions, PURCHASES.key, "inner")
    if late_row := duplicates.filter(feed_position < col("taken")).first():
        raise OutOfOrderError(
            f"message {late_row.feed_id} came out of order, after a later copy of purchase "
            f"{late_row.id_achat}; rebuild in a new folder from the feed in order"
        )


def bootstrap_clients(
    load: Load, raw_clients: DataFrame, run_time: datetime
) -> DataFrame:
    """Clean and store the clients from the initial export."""
    null_metadata = dict.fromkeys(FEED_METADATA_FIELDS, lit(None))
    clients = silver.clean_clients(raw_clients, run_time).withColumns(null_metadata)
    return load.replace(STORED_CLIENTS, clients)


def merge_clients(load: Load, feed_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert clients from the feed. Use ``apply_load`` instead if the store has purchases."""
    updates = get_latest_unapplied_rows(
        feed_rows, load.near(STORED_CLIENTS, feed_rows), CLIENTS.key
    )
    return load.upsert(STORED_CLIENTS, silver.normalize_clients(updates, run_time))


def start(
    load: Load, raw_clients: DataFrame, raw_purchases: DataFrame, run_time: datetime
) -> SilverChanges:
    """Run the initial load of an empty store, building silver from the exports."""
    deduplicated = silver.deduplicate_purchases(raw_purchases).withColumn(
        "origin", lit(STORED)
    )
    validated = silver.with_reject_reason(deduplicated, raw_clients, raw_purchases)
    clients, purchases = run_concurrently(
        load.spark,
        lambda: bootstrap_clients(load, raw_clients, run_time),
        lambda: _store_purchases(load, run_time, validated),
    )
    return SilverChanges(clients, purchases)


def apply_load(
    load: Load, client_rows: DataFrame, purchase_rows: DataFrame, run_time: datetime
) -> SilverChanges:
    """Upsert clients, append purchases and recover orphans whose client arrives in this load."""
    referenced_ids = union_by_name(
        df.select(*CLIENTS.key) for df in (client_rows, purchase_rows)
    )
    stored_ids = load.near(STORED_CLIENTS, referenced_ids).select(*CLIENTS.key)
    incoming_ids = client_rows.select(*CLIENTS.key).distinct()

    # Clients are never deleted, so an orphan is recovered only once, when its client first appears.
    new_client_ids = filter_new_rows(incoming_ids, stored_ids, CLIENTS.key)
    orphans = load.near(QUARANTINED_PURCHASES, client_rows).filter(
        col("reason") == silver.ORPHAN
    )
    recovered = semi_join(orphans, new_client_ids, CLIENTS.key).replace(
        STORED, RECOVERED, "origin"
    )

    new_purchases = deduplicate_new_purchases(load, purchase_rows).withColumn(
        "origin", lit(FEED)
    )
    known_client_ids = union_by_name(
        [semi_join_by_id(stored_ids, purchase_rows, "id_client"), incoming_ids]
    )
    validated = silver.with_reject_reason(
        new_purchases, known_client_ids, purchase_rows
    )
    clients, purchases = run_concurrently(
        load.spark,
        lambda: merge_clients(load, client_rows, run_time),
        lambda: _store_purchases(load, run_time, validated, recovered),
    )
    return SilverChanges(clients, purchases)


def _store_purchases(
    load: Load, run_time: datetime, validated: DataFrame, *recovered: DataFrame
) -> DataFrame:
    validated, is_valid = materialize_as_table(validated), isnull("reason")
    valid_purchases = silver.normalize_purchases(
        union_by_name([validated.filter(is_valid), *recovered]), run_time
    )
    appended, *_ = run_concurrently(
        load.spark,
        lambda: load.append(STORED_PURCHASES, valid_purchases),
        lambda: load.append(QUARANTINED_PURCHASES, validated.filter(~is_valid)),
        lambda: load.append(SEEN_PURCHASE_IDS, build_id_set(validated, "id_achat")),
    )
    return appended


def rebuild_clients(
    raw_clients: DataFrame, feed_rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Rebuild clients from the export and the full feed in one pass."""
    latest_first = [*map(desc, FEED_ORDER), "line_no"]
    latest = keep_first(
        union_by_name([raw_clients, feed_rows]), CLIENTS.key, latest_first
    )
    return silver.normalize_clients(latest, run_time).select(CLIENTS.columns)


def rebuild_purchases(
    raw_purchases: DataFrame, feed_rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Rebuild purchases from the export and the full feed in one pass, including orphans."""
    arrival_order = [asc_nulls_last("line_no"), *FEED_ORDER]
    deduplicated = keep_first_by_id(
        union_by_name([raw_purchases, feed_rows]), "id_achat", arrival_order
    )
    return silver.priced_purchases(deduplicated, run_time)
