"""Report the bronze rows rejected from silver, and reconcile revenue between silver and gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from commerce_lake.functions.money import as_double, exact_sum, zero_if_null, total
from commerce_lake.functions.parsing import parse_amount, parse_timestamp
from commerce_lake.operators.id_sets import split_duplicate_candidates
from commerce_lake.operators.keys import flag_key_exists, union_by_name
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.plans import silver
from commerce_lake.plans.gold import Marts
from commerce_lake.schemas import (
    CLIENTS,
    DATASETS,
    MARTS,
    PURCHASES,
    RAW_PURCHASES,
    Table,
)

KEPT = "kept"
REJECTED_PURCHASES = Table(
    "achats", RAW_PURCHASES.fields | {"reason": "string", "first_line_no": "bigint"}
)


def outcome_counts(raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Count the bronze rows rejected by each rule and the rows kept, including zero counts."""
    reason = coalesce("reason", lit(KEPT))
    deduplicated = silver.deduplicate_purchases(raw_purchases)
    outcomes = (silver.BAD_AMOUNT, silver.ORPHAN, KEPT)
    purchase_counts = silver.with_reject_reason(
        deduplicated, raw_clients, raw_purchases
    ).agg(*(count_if(reason == outcome).alias(outcome) for outcome in outcomes))
    client_counts = (
        raw_clients.select(*CLIENTS.key).distinct().agg(count("*").alias(KEPT))
    )

    def unpivot_counts(table: Table, counts: DataFrame, raw_df: DataFrame) -> DataFrame:
        duplicate_count = raw_df.agg(count("*")).scalar() - sum(
            map(col, counts.columns)
        )
        all_counts = counts.select(duplicate_count.alias(silver.DUPLICATE), "*")
        with_table_name = all_counts.withColumn("table_name", lit(table.name))
        return with_table_name.unpivot(
            "table_name", all_counts.columns, "outcome", "nb_rows"
        )

    return union_by_name(
        [
            unpivot_counts(CLIENTS, client_counts, raw_clients),
            unpivot_counts(PURCHASES, purchase_counts, raw_purchases),
        ]
    )


def rejected_purchases(raw_purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Return rejected raw rows with the reason and, for duplicates, the first occurrence's line."""
    candidates, unique_rows = split_duplicate_candidates(
        raw_purchases.select(RAW_PURCHASES.columns), "id_achat"
    )
    duplicate_ids = (
        candidates.groupBy(*PURCHASES.key)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = salted_lookup(
        candidates, duplicate_ids, PURCHASES.key, "left", spread_by="line_no"
    )
    is_duplicate = col("line_no") > col("first_line_no")
    duplicates = joined.filter(is_duplicate).withColumn("reason", lit(silver.DUPLICATE))
    deduplicated = union_by_name(
        [
            unique_rows,
            joined.filter(~is_duplicate.eqNullSafe(True)).select(RAW_PURCHASES.columns),
        ]
    )
    invalid_rows = silver.with_reject_reason(
        deduplicated, clients, raw_purchases
    ).dropna(subset="reason")
    return union_by_name([duplicates, invalid_rows]).select(REJECTED_PURCHASES.columns)


def unknown_clients(
    raw_purchases: DataFrame, clients: DataFrame, client_feed: DataFrame
) -> DataFrame:
    """Summarise otherwise valid purchases by unknown client id, flagging ids found in the feed."""
    client_ids = clients.select(*CLIENTS.key).distinct()
    deduplicated = silver.deduplicate_purchases(raw_purchases)
    orphans = silver.join_clients(deduplicated, client_ids, "left_anti", raw_purchases)
    amount = parse_amount(col("montant"))
    purchased_at = parse_timestamp(col("date_achat"))
    valid_purchase_time = when(amount.isNotNull(), purchased_at)
    losses = orphans.groupBy(*CLIENTS.key).agg(
        count(amount).alias("nb_purchases"),
        total(amount).alias("lost_revenue"),
        F.min(valid_purchase_time).alias("first_purchase"),
        F.max(valid_purchase_time).alias("last_purchase"),
    )
    with_valid_purchases = losses.filter(col("nb_purchases") > 0)
    return flag_key_exists(
        with_valid_purchases, client_feed, CLIENTS.key, "arrives_later"
    )


def find_duplicate_keys(raw_df: DataFrame, table: Table) -> DataFrame:
    """Find duplicate ids in a bronze table. One version means exact duplicates; more is a conflict."""
    (key,) = table.key
    versions = raw_df.groupBy(*DATASETS[table.name]).agg(
        count("*").alias("copies"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
    )
    key_stats = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("copies").alias("nb_rows"),
        count("*").alias("nb_versions"),
        F.min("first").alias("first_line_no"),
        F.max("last").alias("last_line_no"),
    )
    return key_stats.filter(col("nb_rows") > 1).select(
        lit(table.name).alias("table_name"), "*"
    )


def reconcile(clients: DataFrame, purchases: DataFrame, marts: Marts) -> DataFrame:
    """Break down silver revenue per mart into mart revenue, null-key exclusions and rounding."""
    grouping_keys = Marts("id_client", "produit", "date_achat", "pays")
    silver_totals = (
        silver.join_clients(purchases, clients.select("id_client", "pays"), "inner")
        .groupBy(
            *(isnull(key).alias(name) for name, key in grouping_keys._asdict().items())
        )
        .agg(count("*").alias("nb_rows"), exact_sum("montant").alias("in_silver"))
        .unpivot(
            ["nb_rows", "in_silver"], list(Marts._fields), "table_name", "is_excluded"
        )
    )
    mart_totals = [
        mart_df.agg(
            lit(mart.name).alias("table_name"),
            exact_sum(mart.one_of("montant_total", "revenu_total")).alias("in_mart"),
        )
        for mart, mart_df in zip(MARTS, marts)
    ]
    is_excluded = col("is_excluded")
    totals = (
        union_by_name([silver_totals, *mart_totals])
        .groupBy("table_name")
        .agg(
            zero_if_null(F.sum("in_silver")).alias("in_silver"),
            zero_if_null(F.sum("in_mart")).alias("in_mart"),
            zero_if_null(F.sum(when(is_excluded, col("nb_rows")))).alias(
                "excluded_rows"
            ),
            zero_if_null(F.sum(when(is_excluded, col("in_silver")))).alias("excluded"),
        )
    )
    return totals.select(
        "table_name",
        as_double("in_silver").alias("silver_revenue"),
        as_double("in_mart").alias("mart_revenue"),
        "excluded_rows",
        as_double("excluded").alias("excluded_revenue"),
        as_double(col("in_silver") - col("excluded") - col("in_mart")).alias(
            "rounding_gap"
        ),
    )
