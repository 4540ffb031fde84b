"""Tests for erasure, repairs, snapshots and the revenue bridge against hand-computed values."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from commerce_lake.analytics.trends import compute_revenue_bridge
from commerce_lake.jobs import erasure, layers, publish, snapshots
from commerce_lake.plans.shop import Shop
from commerce_lake.quality import rejects, repairs
from commerce_lake.schemas import CLIENTS, PURCHASES
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.lake import Lake, Layer
from commerce_lake.sources.literals import literal_table
from tests.comparison import assert_same_rows
from tests.shops import add_line_numbers, write_shop
from tests.support import collect_rows

# Synthetic clients and purchases. Some purchases are deliberately malformed.
CLIENT_ROWS = [
    (1, "ann", None, "2024-01-22", "north"),
    (2, "bo", None, None, "south"),
    (3, "cy", None, "2024-02-29", "north"),
]
PURCHASE_ROWS = [
    (1, 1, "2024-01-25 10:00:00", "10", "tea"),
    (2, 2, "2024-01-26 10:00:00", "30", "pot"),
    (3, 2, "2024-01-27 10:00:00", "7", "jam"),
    (4, 1, "2024-02-01 00:00:00", "12", "tea"),
    *((n, 1, "2024-02-02 10:00:00", "30", "pot") for n in (5, 6, 7)),
    (8, 2, "2024-02-03 10:00:00", "5", "cup"),
    (9, 1, "31/01/2024 08:15", "12,50 €", "tea"),
    (10, 1, "2024-02-05T10:00:00+02:00", "4", "tea"),
    (11, 1, "30/02/2024 08:15", "free", "tea"),
    (11, 1, "2024-02-06", "1,5", "tea"),
    (12, 99, "2024-02-06", "1,5", "tea"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = {
        "raw_clients": add_line_numbers(CLIENT_ROWS),
        "raw_achats": add_line_numbers(PURCHASE_ROWS),
    }
    return Shop(spark, write_shop(tmp_path_factory.mktemp("upkeep"), **tables))


@pytest.fixture
def lake(shop, tmp_path):
    data_lake = Lake(shop.spark, str(tmp_path))
    layers.store_silver(
        data_lake, shop.raw_clients(), shop.raw_purchases(), shop.run_time
    )
    return data_lake


def test_interrupted_erasure_removes_all_client_rows_on_retry(shop, lake, monkeypatch):
    database = ServingDatabase(shop.spark, "erasing", f"{lake.root}/serving")
    layers.store_gold(lake, shop.run_time)
    publish.publish_marts(lake, database)
    requests = literal_table(shop.spark, [(2,), (2,), (None,)], "id_client bigint")
    original_write = Layer.write

    def failing_write(layer, table, df):
        if (layer, table) == (lake.silver, PURCHASES):
            df = df.filter("assert_true(id_achat < 0, 'the process died') IS NULL")
        return original_write(layer, table, df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="died"):
        patch.setattr(Layer, "write", failing_write)
        erasure.erase(lake, database, requests, shop.run_time)
    assert erasure.erase(lake, database, requests, shop.run_time) == []

    for file in Path(lake.root).rglob("*.parquet"):
        client_ids = pq.ParquetFile(file).read().to_pydict().get("id_client", [])
        assert 2 not in client_ids or file.parent.name == "erased_clients"
    assert collect_rows(database.read("country_analytics"), "pays", "revenu_total") == [
        ("North", 116.0)
    ]
    layers.store_silver(lake, shop.raw_clients(), shop.raw_purchases(), shop.run_time)
    assert all(
        lake.silver.read(table).filter("id_client = 2").isEmpty()
        for table in (CLIENTS, PURCHASES)
    )


def test_repair_moves_rows_from_quarantine_to_silver_idempotently(shop, lake):
    rejected_df = rejects.rejected_purchases(shop.raw_purchases(), shop.raw_clients())
    lake.quarantine.write(rejects.REJECTED_PURCHASES, rejected_df)
    for _ in range(2):
        repairs.repair(lake, shop.raw_purchases(), shop.run_time)
        repaired_df = lake.silver.read(PURCHASES).filter("id_achat > 8")
        assert_same_rows(
            repaired_df.select("id_achat", "date_achat", "montant", "jour_semaine"),
            [
                (9, datetime(2024, 1, 31, 8, 15), 12.5, "Wednesday"),
                (10, datetime(2024, 2, 5, 10), 4.0, "Monday"),
            ],
        )
        assert_same_rows(
            lake.quarantine.read(rejects.REJECTED_PURCHASES).select(
                "id_achat", "reason"
            ),
            [(11, "bad_amount"), (11, "duplicate"), (12, "bad_amount")],
        )


def test_backfill_does_not_rewrite_other_months(shop, lake):
    february_files = snapshots.backfill(
        lake, shop.run_time, first=date(2024, 2, 1)
    ).inputFiles()
    snapshots_df = snapshots.backfill(lake, shop.run_time, last=date(2024, 1, 1))
    assert set(february_files) < set(snapshots_df.inputFiles())
    assert_same_rows(
        snapshots_df.drop("dernier_achat"),
        [
            ("2024-01", 1, 1, 10.0, 10.0, "Tea", 10, 365.0),
            ("2024-01", 2, 2, 37.0, 18.5, "Jam", None, None),
            ("2024-02", 1, 5, 112.0, 22.4, "Pot", 39, 1048.21),
            ("2024-02", 2, 3, 42.0, 14.0, "Cup", None, None),
            ("2024-02", 3, 0, 0.0, 0.0, None, 1, 0.0),
        ],
    )


def test_revenue_bridge_applies_effects_sequentially(shop):
    assert_same_rows(
        compute_revenue_bridge(shop.purchases()),
        [("2024-02", 47.0, 40.0, 80.0, 100.0, 102.0, 107.0, 102.0)],
    )
