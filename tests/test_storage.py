"""Tests for the load store, serving database, mart publishing and exports."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull, isnull, lit

from commerce_lake.incremental.compaction import compact
from commerce_lake.jobs import layout, publish
from commerce_lake.jobs.layers import MixedBuildsError
from commerce_lake.plans.gold import Marts
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import CLIENT_SUMMARY, MARTS, Table, by_range
from commerce_lake.serving import dashboard
from commerce_lake.sources import loads
from commerce_lake.sources.catalog import KeyCheck, DuplicateKeyError, ServingDatabase
from commerce_lake.sources.documents import (
    read_documents,
    export_documents,
    write_documents,
)
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import LoadStore
from commerce_lake.sources.scratch import materialize, shared_folder
from tests.comparison import assert_same_rows
from tests.support import collect_rows, session_settings

PRICES = Table("prices", {"id": "bigint", "montant": "double"}, key=("id",))
NOTES = Table("notes", PRICES.fields)
RANGE_PARTITIONED = Table("ranged", PRICES.fields, PRICES.key, by_range("id"))
LARGE_ID = 2**16


@pytest.fixture
def prices(spark):
    return lambda *rows: literal_table(spark, rows, PRICES.ddl)


@pytest.fixture(scope="module")
def marts(spark, odd_shop):
    return [materialize(mart) for mart in Shop(spark, odd_shop).marts()]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_session(master, checkpoint_dir):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})

    cluster_session = mock_session("yarn", "hdfs:///scratch")
    shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(mock_session(master, None))


def test_loads_append_upsert_delete_and_rewrite(spark, tmp_path, prices, monkeypatch):
    monkeypatch.setattr(loads, "MAX_FOLDERS", 3)
    store, expected = LoadStore(spark, str(tmp_path / "a folder")), {
        1: 1.0,
        2: 2.0,
        None: 3.0,
    }
    with store.load() as load:
        load.append(PRICES, prices(*expected.items()))
    initial_df = store.read(PRICES)

    for changes in (
        {2: 20.0, 4: 4.0},
        {None: 30.0, 4: None, 1: None},
        {1: 10.0},
        {None: None},
    ):
        with store.load() as load:
            load.upsert(PRICES, prices(*changes.items()), delete_if=isnull("montant"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(store.read(PRICES), expected.items())
        assert_same_rows(spark.sql(store.view_definition(PRICES)), expected.items())

    assert len({Path(file).parent for file in store.read(PRICES).inputFiles()}) == 2
    assert_same_rows(initial_df, [(1, 1.0), (2, 2.0), (None, 3.0)])


def test_repeated_upserts_do_not_rewrite_other_partitions(spark, tmp_path, prices):
    store = LoadStore(spark, str(tmp_path))
    with store.load() as load:
        load.replace(RANGE_PARTITIONED, prices((1, 0.0), (LARGE_ID, 1.0), (None, 2.0)))
    untouched_files = sorted(store.read(RANGE_PARTITIONED, ["1", "none"]).inputFiles())
    for i in range(40):
        with store.load() as load:
            load.upsert(RANGE_PARTITIONED, prices((i % 2, float(i))))

    assert (
        sorted(store.read(RANGE_PARTITIONED, ["1", "none"]).inputFiles())
        == untouched_files
    )
    with store.load() as load:
        scanned_files = load.near(RANGE_PARTITIONED, prices((5, 0.0))).inputFiles()
    assert len(scanned_files) < 10 and not set(scanned_files) & set(untouched_files)
    for df in (
        store.read(RANGE_PARTITIONED),
        spark.sql(store.view_definition(RANGE_PARTITIONED)),
    ):
        assert_same_rows(df, [(0, 38.0), (1, 39.0), (LARGE_ID, 1.0), (None, 2.0)])


def test_compaction_merges_small_files_and_deletes_only_files_from_current_run(
    spark, tmp_path, prices, monkeypatch
):
    store = LoadStore(spark, str(tmp_path))
    rows = [(1, 1.0), (LARGE_ID, 2.0), (2, 3.0)]
    with store.load() as load:
        load.append(RANGE_PARTITIONED, prices(*rows[:2]))
    monkeypatch.setattr(loads, "_OWN_LOADS", set())
    with store.load() as load:
        load.append(RANGE_PARTITIONED, prices(*rows[2:]))

    first = compact(store, RANGE_PARTITIONED)
    second = compact(store, RANGE_PARTITIONED)
    assert first.file_counts == [("0", 2, 1), ("1", 1, 1)]
    assert second.file_counts == [
        ("0", 1, 1),
        ("1", 1, 1),
    ] and store.load_numbers() == [0, 1, 2]
    assert first.superseded == [f"{store.root}/load-0000000000/ranged.append/part=0"]
    assert sorted(file.parts[-4][-1] for file in tmp_path.rglob("*.parquet")) == [
        "0",
        "0",
        "2",
    ]
    assert_same_rows(LoadStore(spark, str(tmp_path)).read(RANGE_PARTITIONED), rows)


def test_interrupted_load_leaves_tables_unchanged(spark, tmp_path, prices):
    store = LoadStore(spark, str(tmp_path))
    with store.load() as load:
        load.replace(PRICES, prices((1, 1.0)))
    with pytest.raises(KeyboardInterrupt), store.load() as load:
        load.replace(PRICES, prices((2, 2.0)))
        load.append(NOTES, prices((2, 2.0)))
        assert collect_rows(load.read(PRICES)) == [(2, 2.0)]
        raise KeyboardInterrupt
    reopened = LoadStore(spark, str(tmp_path))
    assert (
        collect_rows(reopened.read(PRICES)),
        collect_rows(reopened.read(NOTES)),
    ) == ([(1, 1.0)], [])


def test_second_concurrent_commit_fails(spark, tmp_path, prices):
    with pytest.raises(FileExistsError), LoadStore(
        spark, str(tmp_path)
    ).load() as slow_load:
        slow_load.append(PRICES, prices((1, 1.0)))
        with LoadStore(spark, str(tmp_path)).load() as fast_load:
            fast_load.append(PRICES, prices((1, 2.0)))
    assert collect_rows(LoadStore(spark, str(tmp_path)).read(PRICES)) == [(1, 2.0)]


def test_append_rejects_entire_batch_on_duplicate_key(spark, prices):
    database = ServingDatabase.scratch(spark)
    database.replace(PRICES, prices((1, 1.0), (None, 2.0)))
    batches = [
        prices((2, 4.0)),
        prices((None, 8.0), (3, 8.0), (3, 8.0), (4, 8.0)),
        prices(),
    ]
    assert [publish.append_load(database, PRICES, df) for df in batches] == [
        ("appended", 1, 0, 1, 3, 7.0),
        ("refused", 4, 2, 0, 3, 7.0),
        ("appended", 0, 0, 0, 3, 7.0),
    ]
    with pytest.raises(DuplicateKeyError) as exc_info:
        database.upsert(PRICES, prices((None, 1.0), (None, 2.0)))
    assert exc_info.value.check == KeyCheck(offered=2, conflicts=1)


def test_catalog_ignores_temp_views_and_attaches_existing_tables(spark, prices):
    database = ServingDatabase.scratch(spark)
    prices().createOrReplaceTempView("not_served")
    assert collect_rows(database.table_counts()) == []
    database.replace(PRICES, prices((1, 1.0)))
    new_database = ServingDatabase(spark, f"{database.name}_again", database.folder)
    new_database.attach([PRICES, NOTES])
    assert collect_rows(new_database.table_counts()) == [("prices", 1)]


def test_publish_isolates_mart_failures_and_keeps_previous_tables(
    spark, marts, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    database = ServingDatabase.scratch(spark)
    row_counts = [lake.gold.write(table, df).count() for table, df in zip(MARTS, marts)]
    publish.publish_marts(lake, database)

    lake.gold.write(MARTS[0], marts[0].union(marts[0].filter("id_client IS NULL")))
    Path(lake.gold.path(MARTS[1]), "part-9.parquet").write_text(
        "made up for the test: no Parquet"
    )
    lake.gold.write(MARTS[2], marts[2].limit(0))
    report = publish.publish_marts(lake, database).withColumn(
        "error", isnotnull("error")
    )
    assert collect_rows(report.drop("elapsed_time_seconds", "total_seconds")) == [
        ("clients_summary", "failed", 0, row_counts[0], True, 0, 1, row_counts[3]),
        ("products_analytics", "failed", 0, row_counts[1], True, 3, 1, row_counts[3]),
        ("monthly_sales", "empty", 0, 0, False, 0, 1, row_counts[3]),
        (
            "country_analytics",
            "loaded",
            row_counts[3],
            row_counts[3],
            False,
            0,
            1,
            row_counts[3],
        ),
    ]
    assert all(
        0 < row.elapsed_time_seconds <= row.total_seconds for row in report.collect()
    )
    with pytest.raises(MixedBuildsError):
        publish.build_served_dashboard(database)


def test_published_marts_serve_dashboard_and_prune_by_country(spark, marts, tmp_path):
    lake = Lake(spark, str(tmp_path))
    database = ServingDatabase.scratch(spark)
    for table, df in zip(MARTS, marts):
        lake.gold.write(table, df)
    publish.publish_marts(lake, database)
    assert_same_rows(
        publish.build_served_dashboard(database), dashboard.snapshot(Marts(*marts))
    )

    country_clients = publish.read_served_marts(database, "Valdorie").client_summary
    assert_same_rows(country_clients, marts[0].filter("pays = 'Valdorie'"))
    assert all("/part=Valdorie~" in file for file in country_clients.inputFiles())


def test_documents_have_explicit_nulls_and_overwrite_previous_export(spark, tmp_path):
    table = Table(
        "notes", {"text": "string", "amount": "double", "at": "timestamp_ntz"}
    )
    rows = [('"ユキ"\n', float("nan"), datetime(2024, 3, 31, 2, 30)), ("", 1.5, None)]
    for export_rows in ([("stale", 0.0, None)], rows):
        write_documents(
            table, literal_table(spark, export_rows, table.ddl), str(tmp_path)
        )
    files = sorted(tmp_path.glob("notes/*.json"))
    assert [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ] == [
        {"text": '"ユキ"\n', "amount": None, "at": "2024-03-31T02:30:00"},
        {"text": "", "amount": 1.5, "at": None},
    ]
    reloaded_df = read_documents(spark, table, str(tmp_path)).select("text", "at")
    assert_same_rows(reloaded_df, [(text, timestamp) for text, _, timestamp in rows])


def test_export_documents_supports_other_formats(spark, prices, tmp_path):
    export_documents(
        PRICES, prices((1, float("nan")), (2, 2.0)), "orc", {"path": str(tmp_path)}
    )
    assert_same_rows(spark.read.orc(str(tmp_path)), [(1, None), (2, 2.0)])


def test_layout_partitions_by_country_and_sorts_files(
    spark, marts, tmp_path, many_partitions
):
    clients, output_dir = marts[0], str(tmp_path)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        layout.write_by_country(clients.withColumn("pays", lit("Stale")), output_dir)
        layout.write_by_country(clients, output_dir)

    assert_same_rows(
        layout.read_all(spark, output_dir), clients.select(CLIENT_SUMMARY.columns)
    )
    for file in tmp_path.rglob("*.parquet"):
        columns = pq.ParquetFile(file).read().to_pydict()
        assert len(set(columns["pays"])) == 1
        assert columns["montant_total"] == sorted(columns["montant_total"])
    assert len(list(tmp_path.glob("*/country=Valdorie*/*.parquet"))) > 1
    for country in (None, "", "007", "A/B=C%"):
        country_clients = clients.filter(col("pays").eqNullSafe(country))
        assert not country_clients.isEmpty()
        assert_same_rows(
            layout.read_country(spark, output_dir, country), country_clients
        )
