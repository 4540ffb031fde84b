"""Build silver and gold from their stored upstream layers, and report on their contents."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.money import zero_if_null, total
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans import gold, silver
from commerce_lake.schemas import CLIENTS, MARTS, PURCHASES, Table
from commerce_lake.sources.lake import Lake


class MixedBuildsError(RuntimeError):
    """The marts come from different builds, so figures that combine them would not agree."""


def store_clients(lake: Lake, raw_clients: DataFrame, run_time: datetime) -> None:
    """Overwrite the silver clients, excluding erased clients and therefore their purchases."""
    lake.silver.write(
        CLIENTS, silver.clean_clients(lake.without_erased(raw_clients), run_time)
    )


def store_purchases(lake: Lake, raw_purchases: DataFrame, run_time: datetime) -> None:
    """Overwrite the silver purchases, validating them against the stored clients."""
    clients = lake.silver.read(CLIENTS)
    lake.silver.write(
        PURCHASES, silver.clean_purchases(raw_purchases, clients, run_time)
    )


def store_silver(
    lake: Lake, raw_clients: DataFrame, raw_purchases: DataFrame, run_time: datetime
) -> None:
    """Overwrite both silver tables."""
    store_clients(lake, raw_clients, run_time)
    store_purchases(lake, raw_purchases, run_time)


def store_mart(lake: Lake, mart: Table, run_time: datetime) -> None:
    """Rebuild and overwrite one mart from the stored silver tables."""
    clients = lake.silver.read(CLIENTS)
    purchases = lake.silver.read(PURCHASES)
    lake.gold.write(mart, gold.build_mart(mart.name, clients, purchases, run_time))


def store_gold(lake: Lake, run_time: datetime) -> None:
    """Rebuild and overwrite all four marts."""
    mart_dfs = gold.marts(
        lake.silver.read(CLIENTS), lake.silver.read(PURCHASES), run_time
    )
    writes = (
        partial(lake.gold.write, mart, df)
        for mart, df in zip(MARTS, mart_dfs, strict=True)
    )
    run_concurrently(lake.spark, *writes)


def read_stored_marts(lake: Lake) -> gold.Marts:
    """The stored marts; raises if an interrupted run has left them from different builds."""
    marts = gold.Marts(*(lake.gold.read(mart) for mart in MARTS))
    timestamps = union_by_name(
        mart.select("processed_at").limit(1) for mart in marts
    ).collect()
    if len(set(timestamps)) > 1:
        raise MixedBuildsError(
            f"the marts in {lake.gold.folder} come from different builds"
        )
    return marts


def sum_revenue(table: Table) -> Column:
    """Return the total revenue aggregate for a silver or gold table (null for silver clients)."""
    revenue_col = table.one_of("montant", "montant_total", "revenu_total")
    return (total(revenue_col) if revenue_col else lit(None).cast("double")).alias(
        "revenue"
    )


def build_silver_report(
    lake: Lake, raw_clients: DataFrame, raw_purchases: DataFrame
) -> DataFrame:
    """Return raw and cleaned row counts, distinct clients and revenue for each silver table."""
    return union_by_name(
        lake.silver.read(table)
        .agg(
            count("*").alias("rows_clean"),
            count(table.one_of("date_inscription", "date_achat")).alias("rows_dated"),
            count_distinct("id_client").alias("nb_clients"),
            sum_revenue(table),
        )
        .select(
            lit(table.name).alias("table_name"),
            raw_df.agg(count("*")).scalar().alias("rows_raw"),
            "*",
        )
        for table, raw_df in ((CLIENTS, raw_clients), (PURCHASES, raw_purchases))
    )


def build_gold_report(lake: Lake) -> DataFrame:
    """Return the row count, purchase count and revenue for each stored mart."""
    return union_by_name(
        lake.gold.read(mart).agg(
            lit(mart.name).alias("table_name"),
            count("*").alias("nb_rows"),
            zero_if_null(F.sum(mart.one_of("nb_achats", "nb_ventes"))).alias(
                "nb_purchases"
            ),
            sum_revenue(mart),
        )
        for mart in MARTS
    )
