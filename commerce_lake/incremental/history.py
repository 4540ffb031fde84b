"""SCD Type 2 client history and point-in-time sales reporting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from commerce_lake.functions.dates import month_label, month_number
from commerce_lake.functions.money import total
from commerce_lake.operators.keys import prune_to_load_keys, union_by_name, semi_join
from commerce_lake.operators.ordered import (
    previous_row,
    running_max,
    running_sum,
    scan_in_order,
)
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.plans import silver
from commerce_lake.schemas import CLIENTS, Table
from commerce_lake.sources.loads import Load
from commerce_lake.sources.scratch import materialize

TRACKED_COLUMNS = ("nom", "email", "date_inscription", "pays")

CLIENT_HISTORY = Table(
    "client_history",
    {"id_client": "bigint", "version_no": "int"}
    | {column: CLIENTS.fields[column] for column in TRACKED_COLUMNS}
    | {
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    }
    | {"feed_id": "bigint"},
    key=("id_client", "version_no"),
)


def start(load: Load, clients: DataFrame) -> None:
    """Initialize the history with version 1 of each silver client, with no lower validity bound."""
    null_columns = dict.fromkeys(("valid_from", "valid_to", "feed_id"), lit(None))
    initial_version = {"version_no": lit(1), "is_current": lit(True)}
    load.replace(
        CLIENT_HISTORY,
        clients.dropna(subset="id_client").withColumns(null_columns | initial_version),
    )


def apply_scd2_changes(load: Load, feed_rows: DataFrame, run_time: datetime) -> None:
    """Add a version for each feed row that changes a normalized value and close the previous one.

    Rows at or before the row that opened the current version are treated as replays and ignored.
    """
    order_by = ["valid_from", "feed_id"]
    incoming = feed_rows.dropna(subset="id_client").withColumnRenamed(
        "received_at", "valid_from"
    )
    current = prune_to_load_keys(
        load.before(CLIENT_HISTORY).filter("is_current"), incoming, CLIENTS.key
    )
    current_positions = current.select("id_client", struct(*order_by).alias("opened"))
    is_newer = col("opened.feed_id").isNull() | (struct(*order_by) > col("opened"))
    updates = salted_lookup(
        incoming, current_positions, CLIENTS.key, "left", "feed_id"
    ).filter(is_newer)

    candidates = materialize(
        union_by_name(
            [current, silver.normalize_clients(updates.distinct(), run_time)]
        ).select(
            "id_client",
            *order_by,
            *TRACKED_COLUMNS,
            coalesce("version_no", lit(1)).alias("step")
        )
    )
    with_previous = scan_in_order(
        candidates, CLIENTS.key, order_by, before=previous_row(*TRACKED_COLUMNS)
    )
    version_starts = with_previous.filter(
        ~col("before").eqNullSafe(struct(*TRACKED_COLUMNS))
    ).drop("before")
    versions = scan_in_order(
        version_starts, CLIENTS.key, order_by, version_no=running_sum("step")
    )
    version_ends = versions.selectExpr(
        "id_client", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    history_rows = versions.join(version_ends, list(CLIENT_HISTORY.key), "left")
    load.upsert(
        CLIENT_HISTORY, history_rows.withColumn("is_current", col("valid_to").isNull())
    )


def compute_country_revenue_as_of(
    purchases: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute monthly revenue by the client's country at purchase time, excluding unknown clients.

    Most clients never change country and need only an equi-join. For the rest, versions and
    purchases are unioned and scanned in time order, giving m + n rows per client instead of m * n.
    """
    version = struct("version_no", "pays")
    client_countries = materialize(
        history.groupBy("id_client").agg(
            F.max(version)["pays"].alias("current_pays"),
            (F.min(struct("pays")) != F.max(struct("pays"))).alias("has_moved"),
        )
    )
    projected = purchases.select("id_client", "id_achat", "date_achat", "montant")
    dated_purchases = materialize(projected.dropna(subset="date_achat"))
    sales = silver.join_clients(dated_purchases, client_countries, "inner")

    # The first version also covers purchases made before the client record arrived.
    relocated_versions = semi_join(
        history, client_countries.filter("has_moved"), CLIENTS.key
    ).select(
        "id_client",
        when(col("version_no") > 1, col("valid_from")).alias("date_achat"),
        version.alias("version"),
    )
    timeline = scan_in_order(
        union_by_name([sales.filter("has_moved"), relocated_versions]),
        CLIENTS.key,
        ["date_achat", col("version").isNull(), "version.version_no", "id_achat"],
        in_force=running_max("version"),
    )
    sales_with_country = union_by_name(
        [
            sales.filter(~col("has_moved")).withColumn("pays", col("current_pays")),
            timeline.filter(col("version").isNull()).withColumn(
                "pays", col("in_force.pays")
            ),
        ]
    )
    return sales_with_country.groupBy(
        month_label(month_number("date_achat")).alias("annee_mois"), "pays"
    ).agg(
        count("*").alias("nb_purchases"),
        total("montant").alias("revenue"),
        count_if(~col("pays").eqNullSafe(col("current_pays"))).alias("nb_moved"),
    )
