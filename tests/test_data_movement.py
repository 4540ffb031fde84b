"""Test how much data the jobs shuffle and broadcast, which determines how well they scale."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from commerce_lake.analytics import baskets
from commerce_lake.incremental import compaction, mart_refresh, silver_loads
from commerce_lake.jobs import erasure, layers, snapshots
from commerce_lake.models.queries import impute_missing_products
from commerce_lake.operators import edit_distance, id_sets, slices
from commerce_lake.plans import gold
from commerce_lake.plans.shop import Shop
from commerce_lake.quality import profiles, rejects, repairs
from commerce_lake.schemas import API_REQUESTS, PURCHASE_FEED, PURCHASES
from commerce_lake.serving import requests
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import LoadStore
from commerce_lake.streaming import kpis
from tests.comparison import assert_same_rows
from tests.shops import add_line_numbers, write_shop
from tests.support import (
    final_plan,
    collect_rows,
    session_settings,
    measure_shuffle_reads,
)

NB_CLIENTS, NB_PURCHASES = 200, 20_000


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a synthetic shop in which every client has bought every product once."""
    clients = [
        (n, f"client {n}", None, "2024-01-01", "north") for n in range(NB_CLIENTS)
    ]
    purchases = [
        (n, n % NB_CLIENTS, "2024-02-01 10:00:00", "5", f"item {n // NB_CLIENTS}")
        for n in range(NB_PURCHASES + 1)
    ]
    feed_metadata = datetime(2025, 1, 1), 1
    tables = {
        "raw_clients": add_line_numbers(clients),
        "raw_achats": add_line_numbers([*purchases[:-1], purchases[0]]),
        "feed_clients": [(*feed_metadata, *clients[0])],
        "feed_achats": [(*feed_metadata, *purchases[-1])],
    }
    return Shop(spark, write_shop(tmp_path_factory.mktemp("movement"), **tables))


def test_pages_and_slices_are_not_broadcast(spark, shop):
    request_log = [
        (
            1,
            datetime(2025, 1, 1),
            "/clients",
            None,
            2,
            70,
            None,
            "id_client",
            "asc",
            None,
        )
    ]
    pages = requests.client_page_responses(
        literal_table(spark, request_log, API_REQUESTS.ddl), shop.client_summary()
    )
    broadcast_joins = [
        line for line in final_plan(pages).splitlines() if "BroadcastHashJoin" in line
    ]
    assert all("_word" in line for line in broadcast_joins)
    assert sorted(row[1:3] for row in pages.collect()) == [
        (n + 1, n) for n in range(70, 140)
    ]


def test_slice_boundaries_are_not_inlined_in_plan(spark):
    (slice_column,) = slices.build_slice_columns(
        spark.range(100_000), {"id": col("id")}, "id"
    ).values()
    assert len(str(slice_column)) < 500


@pytest.fixture
def passes(spark, tmp_path_factory):
    """Yield a function that measures an action's shuffled rows as a multiple of NB_PURCHASES.

    Automatic broadcast joins are disabled to simulate large tables.
    """

    def measure_shuffle_ratio(action):
        return (
            sum(measure_shuffle_reads(spark, tmp_path_factory.mktemp("events"), action))
            / NB_PURCHASES
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield measure_shuffle_ratio


def assert_row_count(df, expected):
    assert df.count() == expected


def test_cleaning_shuffles_only_duplicate_purchases(shop, passes):
    assert passes(lambda: assert_row_count(shop.purchases(), NB_PURCHASES)) < 0.2


@pytest.mark.parametrize("max_words", [1, 2**20])
def test_id_bitmaps_are_exact_regardless_of_broadcast_limit(
    spark, passes, monkeypatch, max_words
):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_WORDS", max_words)
    boundary_ids = [None, -(2**63), -1, 0, 63, 2**63 - 1]
    ids = [*range(1, 400), *boundary_ids, *boundary_ids, 130, 130, 131, 200, 200, 200]
    rows = list(enumerate(ids))
    df = literal_table(spark, rows, "line int, id bigint")
    first_occurrences = [(ids.index(value), value) for value in set(ids)]
    assert_same_rows(id_sets.keep_first_by_id(df, "id", ["line"]), first_occurrences)
    lookup_df = literal_table(spark, zip(boundary_ids), "id bigint")
    matched_rows = [row for row in rows if row[1] in boundary_ids]
    assert_same_rows(id_sets.semi_join_by_id(df, lookup_df, "id"), matched_rows)
    assert_same_rows(
        id_sets.anti_join_by_id(df, lookup_df, "id"), set(rows) - set(matched_rows)
    )


def test_skewed_client_key_is_aggregated_before_shuffle(spark, passes):
    purchases = spark.range(NB_PURCHASES).selectExpr(
        "nullif(id, 0) AS id_achat",
        "if(id < 50, id, NULL) AS id_client",
        "timestamp_ntz '2024-01-01' AS date_achat",
        "2D AS montant",
        "'Tea' AS produit",
    )
    aggregates = gold.aggregate_by_client_and_product(purchases).select(
        "id_client", *gold.SUM_COLUMNS
    )
    nb_skewed = NB_PURCHASES - 50
    expected = [
        (None, nb_skewed, nb_skewed, 2 * nb_skewed),
        *((n, 1, min(n, 1), 2) for n in range(50)),
    ]
    assert passes(lambda: assert_same_rows(aggregates, expected)) < 0.1


def test_edit_distance_join_does_not_shuffle_unmatched_buckets(spark, passes):
    names = spark.range(NB_PURCHASES // 10).selectExpr("id", "md5(string(id)) AS name")
    typo = names.filter("id = 7").selectExpr("-id AS id", "substr(name, 2) AS name")

    def run_join():
        assert collect_rows(
            edit_distance.edit_distance_join(names, typo, "id", "name", 2)
        ) == [(7, -7, 1)]

    assert passes(run_join) < 0.3


def test_erased_clients_are_excluded_without_shuffle(spark, shop, passes):
    lake = Lake.scratch(spark)
    purchases = shop.raw_purchases()
    lake.note_erased(literal_table(spark, [(1,)], "id_client bigint"))
    nb_remaining = purchases.filter("id_client != 1").count()
    assert (
        passes(lambda: assert_row_count(lake.without_erased(purchases), nb_remaining))
        < 0.1
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = literal_table(
        spark, [(1, None), (None, 1), (None, None), (1, 1)], "a int, b int"
    )
    assert len(set(collect_rows(df.select(erasure._hash_columns(df.columns))))) == 4


def start(shop, store):
    with store.load() as load:
        silver_loads.start(
            load, shop.raw_clients(), shop.raw_purchases(), shop.run_time
        )
    return store


def test_initial_load_shuffles_purchases_only_to_partition_by_month(
    spark, shop, passes
):
    store = LoadStore.scratch(spark)
    assert passes(lambda: start(shop, store)) < 1.3
    assert_row_count(store.read(silver_loads.STORED_PURCHASES), NB_PURCHASES)


def test_client_aggregates_are_written_without_extra_shuffle(spark, shop, passes):
    store = start(shop, LoadStore.scratch(spark))
    assert passes(lambda: mart_refresh.refresh_clients(store, shop.run_time)) < 1.3
    counts = collect_rows(store.read(mart_refresh.STORED_CLIENT_SUMMARY), "nb_achats")
    assert counts == [(NB_PURCHASES // NB_CLIENTS,)] * NB_CLIENTS


def test_rebuild_with_feed_shuffles_only_duplicate_purchases(shop, passes):
    def rebuild():
        sources = shop.raw_purchases(), shop.read(PURCHASE_FEED)
        assert_row_count(
            silver_loads.rebuild_purchases(*sources, shop.run_time), NB_PURCHASES + 1
        )

    assert passes(rebuild) < 0.2


def test_profiling_limits_values_per_task(spark, shop, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "VALUES_PER_TASK", 4_000)

    def profile():
        profile_df = profiles.column_profiles(shop.raw_purchases(), "achats")
        stats = collect_rows(
            profile_df, "column_name", "nb_distinct", "top_value", "top_count"
        )
        assert ("id_achat", NB_PURCHASES, "0", 2) in stats

    assert max(measure_shuffle_reads(spark, tmp_path, profile)) < 4_000


def test_quarantine_and_repair_do_not_shuffle_valid_purchases(spark, shop, passes):
    lake, raw = Lake.scratch(spark), shop.raw_purchases()
    raw = raw.withColumn("montant", expr("if(id_achat = 7, '5,5', montant)"))
    layers.store_silver(lake, shop.raw_clients(), raw, shop.run_time)
    assert (
        passes(
            lambda: assert_row_count(
                rejects.rejected_purchases(raw, shop.raw_clients()), 2
            )
        )
        < 0.2
    )
    assert (
        passes(lambda: assert_row_count(repairs.repair(lake, raw, shop.run_time), 1))
        < 0.2
    )
    assert_row_count(lake.silver.read(PURCHASES), NB_PURCHASES)


def test_single_product_baskets_are_counted_but_not_mined(spark, monkeypatch):
    mined_dfs = []
    original_frequent_sets = baskets.frequent_sets
    monkeypatch.setattr(
        baskets,
        "frequent_sets",
        lambda df, *args: mined_dfs.append(df) or original_frequent_sets(df, *args),
    )
    rows = [(n, datetime(2024, 1, 1), "Tea") for n in (*range(12), 11)]
    rows += [(n, datetime(2024, 1, 1), "Pot") for n in range(3)]
    purchases = literal_table(
        spark, rows, "id_client bigint, date_achat timestamp_ntz, produit string"
    )
    assert collect_rows(baskets.find_frequent_itemsets(purchases, max_size=2)) == [
        ("Pot", "Tea", 2, 3, 0.25)
    ]
    assert [df.count() for df in mined_dfs] == [6]


def test_seeding_streaming_kpis_shuffles_purchases_once(spark, shop, passes):
    store = LoadStore.scratch(spark)
    exports = (shop.raw_clients(), shop.raw_purchases())
    assert passes(lambda: kpis.seed(store, *exports, shop.run_time)) < 1.3
    assert store.read(kpis.KPIS).first()[:3] == (
        NB_CLIENTS,
        NB_PURCHASES,
        5 * NB_PURCHASES,
    )


def test_full_build_shuffles_purchases_once(spark, shop, passes):
    lake = Lake.scratch(spark)

    def build():
        layers.store_silver(
            lake, shop.raw_clients(), shop.raw_purchases(), shop.run_time
        )
        layers.store_gold(lake, shop.run_time)

    assert passes(build) < 1.5
    month = layers.read_stored_marts(lake).monthly_sales.first()
    assert month[:6] == (
        "2024-02",
        NB_PURCHASES,
        5 * NB_PURCHASES,
        5,
        NB_CLIENTS,
        "Item 0",
    )


def test_product_refresh_does_not_shuffle_unaffected_buyers(spark, shop, passes):
    store = start(shop, LoadStore.scratch(spark))
    mart_refresh.refresh_products(store, shop.run_time)
    table = silver_loads.STORED_PURCHASES
    with store.load() as load:
        repeat_purchase = load.before(table).filter("id_achat = 7")
        load.append(table, repeat_purchase.withColumn("id_achat", lit(NB_PURCHASES)))
    assert passes(lambda: mart_refresh.refresh_products(store, shop.run_time)) < 0.2
    product_counts = collect_rows(
        store.read(mart_refresh.PRODUCT_ANALYTICS), "nb_ventes", "nb_clients_uniques"
    )
    assert max(product_counts) == (NB_CLIENTS + 1, NB_CLIENTS)


def test_imputation_does_not_shuffle_purchases_for_cleaning(spark, shop, passes):
    assert passes(lambda: impute_missing_products(spark, shop.data_dir)) < 0.5


def test_load_and_compaction_each_shuffle_purchases_once(spark, shop, passes):
    store = LoadStore.scratch(spark)
    table = silver_loads.STORED_PURCHASES

    def load_and_compact():
        with start(shop, store).load() as load:
            load.append(
                table, load.before(table).limit(1).withColumn("id_achat", lit(-1))
            )
        assert compaction.compact(store, table).file_counts == [("2024-02", 2, 1)]

    assert passes(load_and_compact) < 2.3
    assert_row_count(store.read(table), NB_PURCHASES + 1)


def test_snapshots_shuffle_each_input_by_client_once(shop):
    snapshots_df = snapshots.client_snapshots(*shop.silver_once(), [2024 * 12 + 1])
    assert (
        final_plan(snapshots_df)
        .split("Initial Plan")[0]
        .count("Exchange hashpartitioning")
        == 2
    )
