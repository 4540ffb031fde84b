"""Streaming sales by event time: per country and day, and per product over a 7-day sliding window.

Lateness is determined by each purchase's own arrival time, independent of batch boundaries. Each
batch is merged into stored aggregates, which are partitioned by week. There is no watermark, so no
row is dropped because its file arrives late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from commerce_lake.functions.dates import day_of, hours
from commerce_lake.functions.money import EXACT_SUM_TYPE, exact_sum
from commerce_lake.operators.keys import (
    lookup,
    prune_to_load_keys,
    prune_to_load_dates,
    union_by_name,
    top_per_group,
)
from commerce_lake.schemas import CLIENTS, Table, by_week
from commerce_lake.sources.loads import Load, LoadStore, distinct_partitions
from commerce_lake.sources.scratch import materialize
from commerce_lake.streaming.cleaning import FEED_PURCHASES
from commerce_lake.streaming.runner import build_store_writer

ALLOWED_DELAY_HOURS = 48
WINDOW_DAYS = 7

_AGGREGATE_FIELDS = {"nb_purchases": "bigint", "revenue": EXACT_SUM_TYPE}
_OUTPUT_FIELDS = {"nb_purchases": "bigint", "revenue": "double"}

UNTIMELY_PURCHASES = Table(
    "achats_not_on_time",
    FEED_PURCHASES.fields | {"problem": "string"},
    partitioning=FEED_PURCHASES.partitioning,
)
CLIENT_DAYS = Table(
    "client_days",
    {"sale_day": "date", "id_client": "bigint"} | _AGGREGATE_FIELDS,
    key=("sale_day", "id_client"),
    partitioning=by_week("sale_day"),
)
DAILY_SALES = Table(
    "daily_sales",
    {"sale_day": "date", "pays": "string"} | _OUTPUT_FIELDS | {"nb_buyers": "bigint"},
    key=("sale_day", "pays"),
    partitioning=by_week("sale_day"),
)
PRODUCT_WEEKS = Table(
    "product_weeks",
    {"window_start": "date", "produit": "string"} | _AGGREGATE_FIELDS,
    key=("window_start", "produit"),
    partitioning=by_week("window_start"),
)
TRENDING = Table(
    "trending_products",
    {"window_start": "date", "position": "bigint", "produit": "string"}
    | _OUTPUT_FIELDS,
    key=("window_start", "position"),
    partitioning=by_week("window_start"),
)


def _timing_problem() -> Column:
    purchased_at = col("date_achat")
    received_at = col("received_at")
    return (
        when(purchased_at.isNull(), "undated")
        .when(purchased_at > received_at, "future")
        .when(purchased_at + hours(ALLOWED_DELAY_HOURS) < received_at, "late")
    )


def filter_on_time(purchases: DataFrame) -> DataFrame:
    """Return the purchases received within the allowed delay after their event time."""
    return purchases.filter(_timing_problem().isNull())


def store_untimely_purchases(
    purchases: DataFrame, store: LoadStore
) -> DataStreamWriter:
    """Build a stream that quarantines late, future-dated and undated purchases with the reason."""
    untimely = purchases.withColumn("problem", _timing_problem()).dropna(
        subset="problem"
    )
    return build_store_writer(
        store, untimely, lambda load, batch: load.append(UNTIMELY_PURCHASES, batch)
    )


def _update_daily_aggregates(
    load: Load, table: Table, purchases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge purchases into date-keyed aggregates. Return the deltas and all rows for their dates."""
    date_column = table.partitioning.column
    agg_exprs = [
        count("*").alias("nb_purchases"),
        exact_sum("montant").alias("revenue"),
    ]
    deltas = materialize(purchases.groupBy(*table.key).agg(*agg_exprs))
    partitions = distinct_partitions(table, deltas)
    existing = prune_to_load_keys(load.before(table, partitions), deltas, table.key)
    load.upsert(
        table, union_by_name([existing, deltas]).groupBy(*table.key).agg(*_sum_exprs())
    )
    return deltas, prune_to_load_dates(
        load.read(table, partitions), deltas, date_column
    )


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _AGGREGATE_FIELDS]


def daily_sales(
    purchases: DataFrame, clients: DataFrame, store: LoadStore
) -> DataStreamWriter:
    """Build a stream that maintains ``DAILY_SALES``.

    State has one row per day and client, which keeps distinct buyer counts exact without collecting
    a country's buyers into a single set. Each affected day is fully recomputed using the current
    countries in ``clients``, so a client who changes country is never double-counted.
    """

    def process_batch(load: Load, batch: DataFrame) -> None:
        deltas, client_days = _update_daily_aggregates(load, CLIENT_DAYS, batch)
        countries = prune_to_load_keys(
            clients.select("id_client", "pays"), client_days, CLIENTS.key
        )
        totals = (
            lookup(client_days, countries, CLIENTS.key)
            .groupBy(*DAILY_SALES.key)
            .agg(*_sum_exprs(), count("id_client").alias("nb_buyers"))
        )
        stale = prune_to_load_keys(load.near(DAILY_SALES, deltas), deltas, ["sale_day"])
        load.restate(DAILY_SALES, totals, instead_of=stale)

    on_time_purchases = filter_on_time(purchases).withColumn(
        "sale_day", day_of("date_achat")
    )
    return build_store_writer(store, on_time_purchases, process_batch)


def trending_products(
    purchases: DataFrame, store: LoadStore, limit: int = 5
) -> DataStreamWriter:
    """Build a stream that maintains ``TRENDING``, re-ranking only the windows a batch affects."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        _, window_totals = _update_daily_aggregates(load, PRODUCT_WEEKS, batch)
        order_by = [desc("revenue"), "produit"]
        load.upsert(
            TRENDING, top_per_group(window_totals, ["window_start"], order_by, limit)
        )

    window_starts = sequence(
        day_of("date_achat") - (WINDOW_DAYS - 1), day_of("date_achat")
    )
    valid_purchases = filter_on_time(purchases).dropna(subset="produit")
    return build_store_writer(
        store,
        valid_purchases.withColumn("window_start", explode(window_starts)),
        process_batch,
    )
