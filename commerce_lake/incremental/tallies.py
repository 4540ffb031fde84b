"""Exact running aggregates per client, country and product, with each change applied once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from commerce_lake.functions.money import (
    EXACT_SUM_TYPE,
    to_decimal,
    zero_if_null,
    round_cents,
)
from commerce_lake.incremental.silver_loads import SilverChanges
from commerce_lake.operators.id_sets import approx_semi_join, semi_join_by_id
from commerce_lake.operators.keys import prune_to_load_keys, union_by_name, anti_join
from commerce_lake.plans import gold
from commerce_lake.schemas import CLIENTS, PRODUCT_ANALYTICS, Table, by_range
from commerce_lake.sources.loads import Load, partition_name
from commerce_lake.sources.scratch import materialize_as_table

_SUM_FIELDS = {"nb_rows": "bigint", "nb_sales": "bigint", "revenue": EXACT_SUM_TYPE}

_MIN_MAX_FIELDS = dict.fromkeys(("lowest", "highest"), "double") | dict.fromkeys(
    ("earliest", "latest"), "timestamp_ntz"
)
_CLIENT_PARTITIONING = by_range("id_client")

CLIENT_TALLIES = Table(
    "client_tallies",
    {"id_client": "bigint", "pays": "string"} | _SUM_FIELDS,
    CLIENTS.key,
    _CLIENT_PARTITIONING,
)
CLIENT_PRODUCT_TALLIES = Table(
    "client_product_tallies",
    {"id_client": "bigint", "produit": "string"} | _MIN_MAX_FIELDS | _SUM_FIELDS,
    ("id_client", "produit"),
    _CLIENT_PARTITIONING,
)
# ``nb_achats`` and ``montant_total`` sum the client mart's values, which are rounded per client.
COUNTRY_TALLIES = Table(
    "country_tallies",
    {"pays": "string", "nb_clients": "bigint", "nb_buyers": "bigint"}
    | {"nb_achats": "bigint", "montant_total": EXACT_SUM_TYPE}
    | _SUM_FIELDS,
    key=("pays",),
)
PRODUCT_TALLIES = Table(
    "product_tallies",
    {"produit": "string", "nb_buyers": "bigint"} | _MIN_MAX_FIELDS | _SUM_FIELDS,
    PRODUCT_ANALYTICS.key,
)
PRODUCT_BUYERS = Table(
    "product_buyers",
    {"produit": "string", "id_client": "bigint"},
    partitioning=_CLIENT_PARTITIONING,
)


def update_client_tallies(
    load: Load, changes: SilverChanges, afresh: bool = False
) -> DataFrame:
    """Merge new purchases and country changes into the client aggregates.

    With ``afresh``, the aggregates are recomputed, so ``changes`` must hold all purchases of the
    changed clients. Applies the deltas per country and returns the updated ``COUNTRY_TALLIES``.
    """
    country_updates = changes.clients.select(
        "id_client", "pays", lit(2).alias("recency")
    )
    updates = materialize_as_table(
        union_by_name([country_updates, gold.aggregate_by_client(changes.purchases)])
    )
    stored = semi_join_by_id(load.near(CLIENT_TALLIES, updates), updates, "id_client")
    partial_aggs = (
        updates
        if afresh
        else union_by_name([stored.withColumn("recency", lit(1)), updates])
    )
    client_sums = (zero_if_null(F.sum(name)).alias(name) for name in gold.SUM_COLUMNS)
    merged = partial_aggs.groupBy("id_client").agg(
        max_by("pays", "recency").alias("pays"), *client_sums
    )
    current = load.upsert(CLIENT_TALLIES, merged)

    contributions = [
        load.before(COUNTRY_TALLIES),
        _compute_country_contributions(stored, sign=-1),
        _compute_country_contributions(current, sign=1),
    ]
    country_sums = (
        zero_if_null(F.sum(name)).alias(name) for name in COUNTRY_TALLIES.columns[1:]
    )
    country_tallies = union_by_name(contributions).groupBy("pays").agg(*country_sums)
    return load.replace(COUNTRY_TALLIES, country_tallies.filter("nb_clients > 0"))


def _compute_country_contributions(client_tallies: DataFrame, sign: int) -> DataFrame:
    """Return each client's signed contribution to its country's aggregates.

    Purchases with a null client id are not attributed to any client.
    """
    has_id = col("id_client").isNotNull()
    metrics = {name: col(name) for name in gold.SUM_COLUMNS} | {
        "nb_clients": lit(1),
        "nb_buyers": when(has_id & (col("nb_rows") > 0), 1),
        "nb_achats": when(has_id, col("nb_sales")),
        "montant_total": when(has_id, to_decimal(round_cents("revenue"))),
    }
    signed_metrics = (
        (value if sign > 0 else -value).alias(name) for name, value in metrics.items()
    )
    return client_tallies.select("pays", *signed_metrics)


def update_client_product_tallies(
    load: Load, purchases: DataFrame, clients: DataFrame
) -> DataFrame:
    """Merge new purchases into the client-product aggregates and return all rows for ``clients``."""
    table = CLIENT_PRODUCT_TALLIES
    partition_col = partition_name(CLIENT_PRODUCT_TALLIES)
    aggregates = gold.aggregate_by_client_and_product(purchases, partition_col)
    if not load.is_first_for(table):
        stored = semi_join_by_id(load.near(table, clients), clients, "id_client")
        aggregates = gold.group_by_client_and_product(
            union_by_name([stored, aggregates]), partition_col
        ).agg(*gold.rollup_aggregates())
    return load.upsert(table, aggregates, gather=False)


def update_product_tallies(load: Load, purchases: DataFrame) -> None:
    """Merge new purchases into the product aggregates, counting distinct buyers across all loads."""
    updates = materialize_as_table(
        gold.aggregate_by_client_and_product(purchases.dropna(subset="produit"))
    )
    buyer_pairs = PRODUCT_BUYERS.conform(updates).dropna()
    if not load.is_first_for(PRODUCT_BUYERS):
        stored_pairs = approx_semi_join(
            load.near(PRODUCT_BUYERS, buyer_pairs), buyer_pairs, PRODUCT_BUYERS.columns
        )
        # Force a sort-merge join: pairs compress so well that file size understates broadcast size.
        buyer_pairs = anti_join(
            buyer_pairs, stored_pairs.hint("merge"), PRODUCT_BUYERS.columns
        )
    new_buyers = load.append(PRODUCT_BUYERS, buyer_pairs)
    stored = prune_to_load_keys(
        load.before(PRODUCT_TALLIES), updates, PRODUCT_TALLIES.key
    )
    partial_aggs = union_by_name(
        [stored, updates, new_buyers.withColumn("nb_buyers", lit(1))]
    )
    nb_buyers = zero_if_null(F.sum("nb_buyers")).alias("nb_buyers")
    load.upsert(
        PRODUCT_TALLIES,
        partial_aggs.groupBy("produit").agg(*gold.rollup_aggregates(), nb_buyers),
    )
