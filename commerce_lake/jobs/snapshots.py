"""Historical month-end snapshots of the client mart, which is itself overwritten on each gold run.

Purchases are pre-aggregated by client, product and month, and later steps compute running totals
across months. The history is therefore scanned once regardless of how many months are requested,
and every window's size is bounded by the number of calendar months.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lead, lit, struct, when

from commerce_lake.functions.dates import (
    month_label,
    month_number,
    month_start,
    timestamp_literal,
)
from commerce_lake.functions.money import exact_sum
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans import gold
from commerce_lake.schemas import CLIENT_SUMMARY, CLIENTS, PURCHASES, Table
from commerce_lake.sources.files import Files
from commerce_lake.sources.lake import Lake

_METRIC_COLUMNS = (
    "nb_achats",
    "montant_total",
    "montant_moyen",
    "dernier_achat",
    "produit_favori",
    "jours_depuis_inscription",
    "valeur_client",
)
CLIENT_SNAPSHOTS = Table(
    "client_snapshots",
    {"annee_mois": "string"}
    | {x: CLIENT_SUMMARY.fields[x] for x in ("id_client", *_METRIC_COLUMNS)},
    key=("annee_mois", "id_client"),
)


def backfill(
    lake: Lake, run_time: datetime, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Write snapshots for completed months with sales, from ``first``'s month through ``last``'s.

    Only the partitions for those months are overwritten. Returns all stored snapshots.
    """
    purchases = lake.silver.read(PURCHASES)
    month = month_number("date_achat")
    start, end, current_month = (
        month_number(timestamp_literal(day)) for day in (first, last, run_time)
    )
    target_months = (
        purchases.filter(month.between(start, end) & (month < current_month))
        .select(month)
        .distinct()
    )
    path = lake.gold.path(CLIENT_SNAPSHOTS)
    Files(lake.spark).make_folder(path)
    # Safe to collect: there is at most one row per calendar month.
    if months := sorted(month_no for (month_no,) in target_months.collect()):
        snapshots = client_snapshots(lake.silver.read(CLIENTS), purchases, months)
        writer = snapshots.hint("rebalance", "annee_mois").write.partitionBy(
            "annee_mois"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(path, "overwrite")
    return lake.gold.read(CLIENT_SNAPSHOTS).select(CLIENT_SNAPSHOTS.columns)


def client_snapshots(
    clients: DataFrame, purchases: DataFrame, months: list[int]
) -> DataFrame:
    """Snapshot clients who had purchased or signed up by the end of each of the sorted months."""
    accounts = clients.dropna(subset="id_client").select(
        "id_client", "date_inscription"
    )
    sign_ups = accounts.select(
        "id_client", month_number("date_inscription").alias("month")
    )
    running_window = Window.partitionBy("id_client").orderBy("month")
    agg_funcs = dict.fromkeys(gold.SUM_COLUMNS, F.sum) | {
        "latest": F.max,
        "favourite": F.min,
    }

    def is_in_validity_range(month: Column) -> Column:
        return (month >= col("month")) & coalesce(month < col("next_month"), lit(True))

    running_totals = (
        union_by_name([_compute_monthly_tallies(purchases), sign_ups])
        .filter(col("month") <= months[-1])
        # Every step below is keyed by client, so they all reuse this single shuffle.
        .repartition("id_client")
        .withColumn("favourite", _favourite_product_sort_key())
        .groupBy("id_client", "month")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )
        .withColumn("next_month", lead("month").over(running_window))
        .join(accounts, "id_client")
        .withColumn("snapshot", explode(F.filter(lit(months), is_in_validity_range)))
        .withColumn("produit_favori", col("favourite.produit"))
    )
    metric_cols = gold.client_metrics(today=month_start(col("snapshot") + 1))
    return running_totals.select(
        month_label(col("snapshot")).alias("annee_mois"),
        "id_client",
        *(metric_cols[name].alias(name) for name in _METRIC_COLUMNS),
    )


def _favourite_product_sort_key() -> Column:
    """Return a key that sorts a client's products by descending cumulative count at month end.

    Counts never decrease, so the running minimum of this key gives the favourite at any month.
    """
    running_window = Window.partitionBy("id_client", "produit").orderBy("month")
    sort_key = struct(
        (-F.sum("nb_rows").over(running_window)).alias("deficit"), "produit"
    )
    return when(col("produit").isNotNull(), sort_key)


def _compute_monthly_tallies(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by client, product and month."""
    return (
        purchases.dropna(subset=["id_client", "date_achat"])
        .groupBy("id_client", "produit", month_number("date_achat").alias("month"))
        .agg(
            count("*").alias("nb_rows"),
            count("id_achat").alias("nb_sales"),
            exact_sum("montant").alias("revenue"),
            F.max("date_achat").alias("latest"),
        )
    )
