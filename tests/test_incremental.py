"""Test incremental jobs with different feed batching, replayed loads and repeated refreshes."""

from pathlib import Path

import pytest

from commerce_lake.incremental import (
    corrections,
    history,
    mart_refresh,
    serving_sync,
    silver_loads,
)
from commerce_lake.incremental.silver_loads import STORED_CLIENTS, STORED_PURCHASES
from commerce_lake.jobs.publish import SERVED_CLIENTS
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import (
    CLIENT_FEED,
    CLIENT_SUMMARY,
    CLIENTS,
    MARTS,
    MONTHLY_SALES,
    PURCHASE_FEED,
    PURCHASE_FIELDS,
    PURCHASES,
)
from commerce_lake.serving.listings import CLIENT_RESPONSE_FIELDS
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.feeds import split_into_loads
from commerce_lake.sources.loads import LoadStore
from commerce_lake.sql_definitions import get_query_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.support import sql_rows


@pytest.fixture(scope="module")
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


@pytest.fixture(scope="module")
def store(shop, tmp_path_factory):
    """Build silver tables and marts from loads whose client batches arrive late, in reverse order."""
    store = LoadStore(shop.spark, str(tmp_path_factory.mktemp("incremental")))
    with store.load() as load:
        silver_loads.start(
            load, shop.raw_clients(), shop.raw_purchases(), shop.run_time
        )
    mart_refresh.refresh_all(store, shop.run_time)
    (old_clients, old_purchases), (new_clients, new_purchases) = split_into_loads(
        [shop.read(CLIENT_FEED), shop.read(PURCHASE_FEED)], 2
    )
    for client_batch, purchase_batch in (
        (old_clients.limit(0), old_purchases),
        (new_clients, new_purchases),
        (old_clients, old_purchases),
    ):
        with store.load() as load:
            silver_loads.apply_load(load, client_batch, purchase_batch, shop.run_time)
    mart_refresh.refresh_all(store, shop.run_time)
    return store


def test_silver_and_marts_match_full_rebuild(shop, store):
    results = {
        "clean_clients_after_feeds": store.read(STORED_CLIENTS).select(CLIENTS.columns),
        "append_purchases": store.read(STORED_PURCHASES).select(
            *PURCHASE_FIELDS, "origin"
        ),
    } | {f"{mart.name}_after_feeds": store.read(mart) for mart in MARTS}
    for query_name, df in results.items():
        assert_matches_sql(df, get_query_sql(query_name), shop.data_dir)


def test_only_affected_rows_are_written(shop, store):
    first_refresh_load_no = len(MARTS)
    for mart in (MONTHLY_SALES, CLIENT_SUMMARY):
        assert (
            0
            < store.changes_after(mart, first_refresh_load_no).count()
            < store.read(mart).count()
        )
    assert_same_rows(
        store.changes_after(MONTHLY_SALES, 0).select("annee_mois"),
        sql_rows(
            shop.data_dir,
            "SELECT annee_mois FROM refresh_monthly_sales WHERE refreshed",
        ),
    )
    directories = {
        Path(file).parents[1].name for file in store.read(STORED_PURCHASES).inputFiles()
    }
    assert directories == {"achats.append"}


def test_reading_one_month_prunes_other_partitions(store):
    january = store.read(STORED_PURCHASES, ["2025-01"])
    assert {Path(file).parent.name for file in january.inputFiles()} == {"part=2025-01"}
    expected = store.read(STORED_PURCHASES).filter(
        "annee_achat = 2025 AND mois_achat = 1"
    )
    assert_same_rows(january, expected)


def test_load_and_refresh_are_idempotent(shop, store):
    with store.load() as load:
        feeds = shop.read(CLIENT_FEED), shop.read(PURCHASE_FEED)
        assert all(
            df.isEmpty() for df in silver_loads.apply_load(load, *feeds, shop.run_time)
        )
    committed_loads = store.load_numbers()
    mart_refresh.refresh_all(store, shop.run_time)
    assert store.load_numbers() == committed_loads


def test_serving_sync_applies_changes_and_is_idempotent(spark, shop, store):
    database = ServingDatabase.scratch(spark)
    new_build = store.read(CLIENT_SUMMARY)
    database.replace(SERVED_CLIENTS, shop.client_summary())
    nb_changes = serving_sync.sync_clients(database, new_build).count()
    assert (
        0
        < nb_changes
        == database.store(SERVED_CLIENTS).changes_after(SERVED_CLIENTS, 0).count()
    )
    served = database.read(SERVED_CLIENTS.name)
    assert_same_rows(
        served.select(*CLIENT_RESPONSE_FIELDS),
        new_build.select(*CLIENT_RESPONSE_FIELDS),
    )
    assert serving_sync.sync_clients(database, new_build).isEmpty()


def test_corrections_across_two_loads_match_rebuild_and_ignore_replay(spark, shop):
    store = LoadStore.scratch(spark)
    feed = shop.read(PURCHASE_FEED)
    clients = silver_loads.rebuild_clients(
        shop.raw_clients(), shop.read(CLIENT_FEED), shop.run_time
    )
    with store.load() as load:
        load.replace(PURCHASES, shop.purchases())
        silver_loads.bootstrap_clients(load, shop.raw_clients(), shop.run_time)
    with store.load() as load:
        silver_loads.merge_clients(load, shop.read(CLIENT_FEED), shop.run_time)
    (first_batch,), (second_batch,) = split_into_loads([feed], 2)
    for batch in (first_batch, second_batch, first_batch):
        with store.load() as load:
            corrections.apply_corrections(load, batch, clients, shop.run_time)
        corrections.refresh_marts(store, shop.run_time)

    assert store.load_numbers()[-1] == load.load_no
    assert store.changes_after(PURCHASES, load.load_no - 1).isEmpty()
    for mart in MARTS:
        rebuild_sql = get_query_sql(f"{mart.name}_after_corrections")
        assert_matches_sql(store.read(mart), rebuild_sql, shop.data_dir)
    columns = ", ".join(PURCHASE_FIELDS)
    corrected_sql = f"""
        SELECT {columns} FROM clean_purchases ANTI JOIN merge_purchase_corrections USING (id_achat)
        UNION ALL SELECT {columns} FROM merge_purchase_corrections WHERE action <> 'deleted'
    """
    stored = store.read(PURCHASES).select(*PURCHASE_FIELDS)
    assert_same_rows(stored, sql_rows(shop.data_dir, corrected_sql))


def test_history_ignores_replays(spark, shop, many_partitions):
    store = LoadStore.scratch(spark)
    feed = shop.read(CLIENT_FEED)
    with store.load() as load:
        history.start(load, shop.clients())
    (first_batch,), *_ = split_into_loads([feed], 3)
    for batch in (first_batch, feed, first_batch):
        with store.load() as load:
            history.apply_scd2_changes(load, batch, shop.run_time)
    stored = store.read(history.CLIENT_HISTORY).drop("feed_id")
    assert_matches_sql(stored, get_query_sql("client_history"), shop.data_dir)
