"""Test the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, spark_partition_id, when

from commerce_lake.jobs import layout
from commerce_lake.operators import ordered
from commerce_lake.operators.keys import lookup
from commerce_lake.operators.skew import hot_key_salt_counts
from commerce_lake.plans import gold, silver
from commerce_lake.plans.shop import Shop
from commerce_lake.settings import SNAPSHOT_TIME
from tests.support import final_plan, collect_rows, session_settings


@pytest.fixture
def skewed_export(spark):
    """Build an export where a third of rows share a client and a third have a null purchase ID."""
    row_id = col("id")
    return spark.range(60_000).select(
        row_id.alias("line_no"),
        when(row_id % 3 != 1, row_id).alias("id_achat"),
        when(row_id % 3 == 0, 0).otherwise(row_id % 5_000).alias("id_client"),
        lit("2024-01-01 00:00:00").alias("date_achat"),
        lit("5").alias("montant"),
        lit("tea").alias("produit"),
    )


def test_mart_prunes_columns_and_parses_once(spark, small_shop):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = final_plan(Shop(spark, small_shop).country_analytics())
    assert (
        "struct<line_no:bigint,id_achat:bigint,id_client:bigint,montant:string>" in plan
    )
    assert plan.count("RLIKE(montant") == 1
    assert plan.count("row_number(), 1, Partial") == 2
    assert not any(
        keyword in plan
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_only_monthly_mart_rescans_purchases_in_full_build(spark, odd_shop):
    clients_df, purchases_df = Shop(spark, odd_shop).silver_once()
    marts = gold.marts(clients_df, purchases_df, SNAPSHOT_TIME)
    files = set(purchases_df.inputFiles())
    readers = [
        name for name, mart in marts._asdict().items() if files & set(mart.inputFiles())
    ]
    assert readers == ["monthly_sales"]


def test_cleaning_avoids_partition_skew_when_clients_cannot_be_broadcast(
    spark, skewed_export, many_partitions
):
    clients_df = spark.range(5_000).toDF("id_client")
    cleaned_df = silver.clean_purchases(skewed_export, clients_df, SNAPSHOT_TIME)
    partition_sizes = [
        n for _, n in collect_rows(cleaned_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 40_001
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_lookup_against_same_key_aggregate_supports_aqe_skew_join(
    spark, skewed_export, many_partitions
):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup(
            skewed_export, skewed_export.groupBy("id_client").count(), ["id_client"]
        )
        plan = final_plan(
            joined_df.groupBy("id_client").agg(F.max(col("line_no") * col("count")))
        )
    assert "skew=true" in plan


def test_read_country_uses_partition_pruning(spark, small_shop, tmp_path):
    layout.write_by_country(Shop(spark, small_shop).client_summary(), str(tmp_path))
    plan = final_plan(layout.read_country(spark, str(tmp_path), "Valdorie"))
    assert "= Valdorie~" in plan.split("PartitionFilters")[1]


def test_client_filter_is_pushed_down_and_labels_are_cleaned_once(spark, small_shop):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        client_plan = final_plan(
            Shop(spark, small_shop).client_summary().filter("id_client = 1234")
        )
        purchases_plan = final_plan(
            Shop(spark, small_shop).purchases().filter("produit IS NOT NULL")
        )
    assert "EqualTo(id_client,1234)" in client_plan
    assert purchases_plan.count("initcap") == 1


def test_scan_in_time_shuffles_once_and_splits_hot_key(
    skewed_export, many_partitions, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        ordered, "materialize", lambda df: captured_dfs.append(df) or df
    )
    ordered.scan_in_time(
        skewed_export, ["id_client"], col("line_no"), [], place=ordered.rank()
    )
    (df,) = captured_dfs
    assert final_plan(df).split("Initial Plan")[0].count("Exchange") == 1
    assert (
        max(n for *_, n in collect_rows(df.groupBy("id_client", "_slice").count()))
        < 1_000
    )


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    keys_df = spark.range(100_000).select(
        when(col("id") % 250 != 0, col("id")).alias("key")
    )
    assert hot_key_salt_counts(keys_df) is None
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        salt_counts = hot_key_salt_counts(keys_df)
    assert set(collect_rows(keys_df.select(isnull("key"), salt_counts).distinct())) == {
        (True, 32),
        (False, 1),
    }
