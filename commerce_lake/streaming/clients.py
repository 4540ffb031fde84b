"""Per-client streaming tables: running totals, baskets, and first-week activity of new accounts.

State never expires, so it is kept in the stored tables rather than in executor memory. Each batch
is pre-aggregated and then merged with the existing rows of the affected clients, which are read
from the matching id-range partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.aggregates import top_label_by_score
from commerce_lake.functions.dates import hours, seconds_between
from commerce_lake.functions.money import EXACT_SUM_TYPE, to_decimal
from commerce_lake.functions.text import clean_label
from commerce_lake.operators.keys import (
    keep_first,
    lookup,
    prune_to_load_keys,
    union_by_name,
    anti_join,
)
from commerce_lake.operators.sessions import sessionize_spans, time_bucket
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.schemas import CLIENTS, FEED_ORDER, Table, by_range
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.loads import Load, LoadStore
from commerce_lake.sources.scratch import materialize
from commerce_lake.streaming.runner import build_store_writer

_AGGREGATE_FIELDS = {"nb_purchases": "bigint", "revenue": EXACT_SUM_TYPE}
_MAX_FIELDS = {"max_amount": "double", "last_purchase": "timestamp_ntz"}
_CLIENT_PARTITIONING = by_range("id_client")

CLIENT_PRODUCTS = Table(
    "client_products",
    {"id_client": "bigint", "produit": "string"} | _AGGREGATE_FIELDS | _MAX_FIELDS,
    key=("id_client", "produit"),
    partitioning=_CLIENT_PARTITIONING,
)
CLIENT_TOTALS = Table(
    "client_totals",
    {"id_client": "bigint", "nb_purchases": "bigint", "spend": "double"}
    | _MAX_FIELDS
    | {"produit_favori": "string"},
    key=CLIENTS.key,
    partitioning=_CLIENT_PARTITIONING,
)
BASKETS = Table(
    "baskets",
    {"id_client": "bigint", "started_at": "timestamp_ntz", "ended_at": "timestamp_ntz"}
    | _AGGREGATE_FIELDS,
    key=("id_client", "started_at"),
    partitioning=_CLIENT_PARTITIONING,
)
NEW_ACCOUNTS = Table(
    "new_accounts",
    {"id_client": "bigint", "arrived_at": "timestamp_ntz", "pays": "string"}
    | _AGGREGATE_FIELDS
    | {"first_received": "timestamp_ntz"},
    key=CLIENTS.key,
    partitioning=_CLIENT_PARTITIONING,
)
EARLY_ARRIVING_PURCHASES = Table(
    "achats_ahead_of_account",
    {"id_client": "bigint", "received_at": "timestamp_ntz"} | _AGGREGATE_FIELDS,
    partitioning=_CLIENT_PARTITIONING,
)


def _to_partial_aggregates(purchases: DataFrame) -> DataFrame:
    """Convert each purchase with a non-null client id to a single-purchase partial aggregate."""
    initial_aggregates = {"nb_purchases": lit(1), "revenue": to_decimal("montant")}
    return purchases.dropna(subset="id_client").withColumns(initial_aggregates)


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _AGGREGATE_FIELDS]


def client_totals(purchases: DataFrame, database: ServingDatabase) -> DataStreamWriter:
    """Build a stream that maintains the ``CLIENT_TOTALS`` serving table, which is initially empty."""
    store = database.store(CLIENT_TOTALS)
    if not store.load_numbers():
        database.replace(CLIENT_TOTALS, store.read(CLIENT_TOTALS))
    agg_exprs = [*_sum_exprs(), *(F.max(name).alias(name) for name in _MAX_FIELDS)]

    def process_batch(load: Load, batch: DataFrame) -> None:
        existing = prune_to_load_keys(
            load.near(CLIENT_PRODUCTS, batch), batch, CLIENTS.key
        )
        products = (
            union_by_name([existing, batch])
            .groupBy(*CLIENT_PRODUCTS.key)
            .agg(*agg_exprs)
        )
        top_product = top_label_by_score("produit", "nb_purchases").alias(
            "produit_favori"
        )
        totals = (
            load.upsert(CLIENT_PRODUCTS, products)
            .groupBy("id_client")
            .agg(*agg_exprs, top_product)
        )
        load.upsert(CLIENT_TOTALS, totals.withColumnRenamed("revenue", "spend"))

    max_columns = {"max_amount": col("montant"), "last_purchase": col("date_achat")}
    partial_aggregates = CLIENT_PRODUCTS.conform(
        _to_partial_aggregates(purchases).withColumns(max_columns)
    )
    return build_store_writer(
        store,
        partial_aggregates,
        process_batch,
        lambda: database.attach([CLIENT_TOTALS]),
    )


def baskets(
    purchases: DataFrame, store: LoadStore, gap_seconds: int
) -> DataStreamWriter:
    """Build a stream that sessionizes purchases into ``BASKETS``, including open sessions.

    A late purchase can extend an existing basket or merge two. Superseded rows are deleted.
    """
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    agg_exprs = [*bounds, *_sum_exprs()]

    def process_batch(load: Load, batch: DataFrame) -> None:
        buckets = batch.groupBy(
            "id_client", time_bucket("started_at", gap_seconds)
        ).agg(*agg_exprs)
        earliest_starts = batch.groupBy("id_client").agg(
            F.min("started_at").alias("earliest_new")
        )
        merge_candidates = lookup(
            load.near(BASKETS, batch), earliest_starts, CLIENTS.key, "inner"
        ).filter(seconds_between(col("ended_at"), col("earliest_new")) <= gap_seconds)
        spans = union_by_name([buckets.select(BASKETS.columns), merge_candidates])
        sessionized = materialize(sessionize_spans(spans, "id_client", gap_seconds))
        is_existing = col("earliest_new").isNotNull()
        superseded = sessionized.filter(
            is_existing & (col("started_at") > col("session_start"))
        )
        merged_baskets = sessionized.groupBy("id_client", "session_start").agg(
            *agg_exprs
        )
        load.upsert(
            BASKETS, union_by_name([merged_baskets, superseded]), delete_if=is_existing
        )

    span_columns = dict.fromkeys(("started_at", "ended_at"), col("date_achat"))
    return build_store_writer(
        store,
        BASKETS.conform(_to_partial_aggregates(purchases).withColumns(span_columns)),
        process_batch,
    )


def first_week(
    client_feed: DataFrame,
    purchases: DataFrame,
    exported_clients: DataFrame,
    store: LoadStore,
    hours_before: int = 24,
    hours_after: int = 168,
) -> DataStreamWriter:
    """Build a stream that maintains ``NEW_ACCOUNTS`` from purchases received around account arrival.

    Purchases are buffered in a table until their account arrives, so either stream may run ahead.
    """
    account_columns = ["id_client", "arrived_at", "pays"]
    arrived_at = col("arrived_at")
    received_at = col("received_at")
    in_window = received_at.between(
        arrived_at - hours(hours_before), arrived_at + hours(hours_after)
    )

    def process_batch(load: Load, batch: DataFrame) -> None:
        exported_keys = prune_to_load_keys(
            exported_clients.select(*CLIENTS.key), batch, CLIENTS.key
        ).distinct()
        events = materialize(
            salted_lookup(batch, exported_keys, CLIENTS.key, "left_anti", "received_at")
        )
        is_purchase = col("nb_purchases").isNotNull()
        new_purchases = events.filter(is_purchase).select(
            EARLY_ARRIVING_PURCHASES.columns
        )

        existing_accounts = prune_to_load_keys(
            load.near(NEW_ACCOUNTS, events), events, CLIENTS.key
        )
        first_sign_ups = keep_first(
            events.filter(~is_purchase), CLIENTS.key, FEED_ORDER
        )
        account_inserts = anti_join(
            first_sign_ups, existing_accounts, CLIENTS.key
        ).select(
            "id_client",
            received_at.alias("arrived_at"),
            clean_label(col("pays")).alias("pays"),
            *(lit(0).alias(name) for name in _AGGREGATE_FIELDS),
            lit(True).alias("is_new"),
        )
        accounts = materialize(union_by_name([existing_accounts, account_inserts]))

        new_accounts = accounts.filter("is_new")
        buffered = prune_to_load_keys(
            load.near(EARLY_ARRIVING_PURCHASES, new_accounts), new_accounts, CLIENTS.key
        )
        matched = salted_lookup(
            union_by_name([new_purchases, buffered]),
            accounts.select(account_columns),
            CLIENTS.key,
            "inner",
            "received_at",
        )
        totals = (
            union_by_name(
                [
                    accounts,
                    matched.filter(in_window).withColumn("first_received", received_at),
                ]
            )
            .groupBy(account_columns)
            .agg(*_sum_exprs(), F.min("first_received").alias("first_received"))
        )
        run_concurrently(
            load.spark,
            lambda: load.upsert(NEW_ACCOUNTS, totals),
            lambda: load.append(
                EARLY_ARRIVING_PURCHASES,
                anti_join(new_purchases, accounts, CLIENTS.key),
            ),
        )

    sign_ups = client_feed.dropna(subset="id_client").select(
        "id_client", "pays", *FEED_ORDER
    )
    partial_aggregates = _to_partial_aggregates(purchases).select(
        EARLY_ARRIVING_PURCHASES.columns
    )
    return build_store_writer(
        store, union_by_name([sign_ups, partial_aggregates]), process_batch
    )
