"""Streaming tests for crash recovery, replayed batches, late data and out-of-sync feeds."""

import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from commerce_lake.concurrency import run_concurrently
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import CLIENT_FEED, PURCHASE_FEED, PURCHASE_FIELDS
from commerce_lake.sources.files import Files
from commerce_lake.sources.literals import literal_table
from commerce_lake.sql_definitions import get_query_sql
from commerce_lake.streaming import cleaning, runner, sales
from commerce_lake.streaming.jobs import STREAM_JOBS, LiveShop
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shops import add_line_numbers, write_shop
from tests.support import collect_rows, session_settings

NOON = datetime(2025, 3, 29, 12)


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_purchase(feed_id, id_achat, made, received, id_client=1, montant="10"):
    return at(received), feed_id, id_achat, id_client, str(at(made)), montant, "tea"


@pytest.fixture
def live(spark, tmp_path):
    data_dir = write_shop(
        tmp_path / "data",
        raw_clients=add_line_numbers([(1, None, None, None, "north")]),
        raw_achats=add_line_numbers([(100, 1, None, "5", "cup")]),
        feed_clients=[(at(0), 1, 2, None, None, None, "south")],
    )
    return LiveShop(
        Shop(spark, data_dir), str(tmp_path / "inbox"), str(tmp_path / "live")
    )


def deliver(live, feed, *rows):
    df = literal_table(live.shop.spark, rows, feed.ddl)
    df.coalesce(1).write.parquet(live.inbox(feed), mode="append")


def catch_up(live, *job_names):
    runner.run(live.shop.spark, live.stages(live.wire(job_names)))


def crash_once(live, monkeypatch, job_name, store_name, after_commit):
    """Simulate a stream failure immediately before or after its load is committed."""
    stages = live.stages(live.wire([job_name]))
    original_rename = Files.rename

    def failing_rename(files, source, target):
        if after_commit or f"/{store_name}/" not in target:
            original_rename(files, source, target)
        if f"/{store_name}/" in target:
            raise OSError("the process died")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(Files, "rename", failing_rename)
        runner.run(live.shop.spark, stages)


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_recovery_processes_records_exactly_once(live, monkeypatch, after_commit):
    purchase = make_purchase(1, 1, made=0, received=0)
    deliver(
        live,
        PURCHASE_FEED,
        purchase,
        purchase,
        make_purchase(2, 2, 0, 1, montant="free"),
    )
    for store_name in ("silver", "daily_sales"):
        crash_once(live, monkeypatch, "daily_sales", store_name, after_commit)
    two_days = 48 * 60
    deliver(
        live,
        PURCHASE_FEED,
        make_purchase(3, 2, 0, 2),
        make_purchase(4, 100, 0, 3),
        make_purchase(5, 3, 0, 4, id_client=9),
        make_purchase(6, 4, made=5, received=two_days + 5),
        make_purchase(7, 5, made=5, received=two_days + 6),
    )
    catch_up(live, "daily_sales")

    assert collect_rows(live.daily_sales().stored()) == [
        (NOON.date(), "North", 2, 20.0, 1)
    ]
    assert_same_rows(
        live.store("silver").read(cleaning.FEED_REJECTS).select("feed_id", "reason"),
        [
            (1, "duplicate"),
            (2, "bad_amount"),
            (3, "duplicate"),
            (4, "duplicate"),
            (5, "orphan"),
        ],
    )
    late_df = live.store("not_on_time").read(sales.UNTIMELY_PURCHASES)
    assert collect_rows(late_df, "id_achat", "problem") == [(5, "late")]


def test_out_of_order_file_does_not_drop_purchases(live):
    sixty_years_ago = -60 * 365 * 1_440
    for feed_id, offset_minutes in ((2, 0), (1, sixty_years_ago)):
        deliver(
            live,
            PURCHASE_FEED,
            make_purchase(feed_id, feed_id, offset_minutes, offset_minutes),
        )
        catch_up(live, "trending_products")
    assert live.trending_products().stored().count() == 14


def test_out_of_order_duplicate_fails_batch_before_commit(live):
    deliver(live, PURCHASE_FEED, make_purchase(2, 7, 0, 10))
    catch_up(live, "cleaning")
    deliver(
        live,
        PURCHASE_FEED,
        make_purchase(1, 7, 0, 5, montant="99"),
        make_purchase(3, 8, 0, 20),
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        catch_up(live, "cleaning")
    assert collect_rows(live.cleaning().stored(), "id_achat", "montant") == [(7, 10.0)]


def test_deduplicates_across_single_file_batches(spark, live, many_partitions):
    live = LiveShop(live.shop, live.inboxes, live.root, files_per_batch=1)
    purchases = [
        make_purchase(n, n % 12, 0, n, montant=str(n + 1)) for n in reversed(range(24))
    ]
    feed = literal_table(spark, purchases, PURCHASE_FEED.ddl)
    jobs = live.wire(["cleaning", "kpis"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        runner.replay(
            spark, {live.inbox(PURCHASE_FEED): feed}, live.stages(jobs), nb_loads=1
        )
    assert live.store("silver").load_numbers() == [0, 1, 2, 3]
    first_occurrences = [(n, n + 1.0) for n in range(12)]
    assert_same_rows(
        jobs["cleaning"].stored().select("id_achat", "montant"), first_occurrences
    )
    assert collect_rows(jobs["kpis"].stored(), "total_achats", "chiffre_affaires") == [
        (13, 83.0)
    ]


def test_all_streams_match_reference_sql_with_single_file_batches(
    spark, odd_shop, tmp_path, many_partitions
):
    shop = Shop(spark, odd_shop)
    live = LiveShop(
        shop, f"{tmp_path}/inbox", f"{tmp_path}/live", "by_file", files_per_batch=1
    )
    feeds = {live.inbox(feed): shop.read(feed) for feed in (CLIENT_FEED, PURCHASE_FEED)}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        jobs = live.wire(STREAM_JOBS)
        runner.replay(spark, feeds, live.stages(jobs), nb_loads=1)
    for store_name in (
        "silver",
        "daily_sales",
        "trending_products",
        "baskets",
        "first_week",
        "kpis",
    ):
        assert max(live.store(store_name).load_numbers()) > 1

    outputs = {name: job.stored() for name, job in jobs.items()}
    landing_df = outputs["landing"].select(PURCHASE_FEED.columns)
    assert_same_rows(landing_df, shop.read(PURCHASE_FEED).distinct())
    results_by_query = {
        "stream_clean_purchases": outputs["cleaning"].select(
            *PURCHASE_FIELDS, "received_at"
        ),
        "stream_daily_sales": outputs["daily_sales"],
        "stream_trending_products": outputs["trending_products"],
        "stream_client_totals": outputs["client_totals"],
        "stream_baskets": outputs["baskets"],
        "stream_signup_purchases": outputs["first_week"],
        "stream_kpis": outputs["kpis"],
    }
    for name, result_df in results_by_query.items():
        assert_matches_sql(result_df, get_query_sql(name), odd_shop)


def test_client_changing_country_between_restarts_is_counted_once(live):
    deliver(live, PURCHASE_FEED, make_purchase(1, 1, 0, 0))
    catch_up(live, "daily_sales")
    write_shop(
        Path(live.shop.data_dir),
        raw_clients=add_line_numbers([(1, None, None, None, "south")]),
    )
    deliver(live, PURCHASE_FEED, make_purchase(2, 2, 5, 5))
    catch_up(live, "daily_sales")
    assert collect_rows(live.daily_sales().stored()) == [
        (NOON.date(), "South", 2, 20.0, 1)
    ]


def test_late_purchases_merge_and_extend_basket_sessions(live):
    deliver(
        live,
        PURCHASE_FEED,
        *(make_purchase(n, n, minute, 200) for n, minute in enumerate([0, 60, 150])),
    )
    catch_up(live, "baskets")
    assert live.baskets().stored().count() == 3
    deliver(
        live, PURCHASE_FEED, make_purchase(3, 3, 30, 300), make_purchase(4, 4, 121, 300)
    )
    catch_up(live, "baskets")
    assert_same_rows(
        live.baskets().stored(),
        [(1, at(0), at(60), 3, 30.0), (1, at(121), at(150), 2, 20.0)],
    )


def test_purchases_join_late_arriving_client_and_kpis_use_latest_country(live):
    job_names = ("first_week", "kpis")
    early_purchases = [
        make_purchase(n, n, 0, received, id_client=2)
        for n, received in enumerate([-1_441, -1_440])
    ]
    deliver(live, PURCHASE_FEED, *early_purchases)
    catch_up(live, *job_names)
    assert collect_rows(live.first_week().stored()) == []
    assert collect_rows(live.kpis().stored()) == [(1, 1, 5.0, 5.0, "North", "Cup")]

    client_events = [
        (at(n), n, 2, None, None, None, country)
        for n, country in enumerate(["south", "west"])
    ]
    deliver(live, CLIENT_FEED, *client_events)
    catch_up(live, *job_names)
    assert collect_rows(live.first_week().stored()) == [
        (2, at(0), "South", 1, 10.0, at(-1_440))
    ]
    assert collect_rows(live.kpis().stored()) == [(2, 3, 25.0, 8.33, "West", "Tea")]


def test_landing_deduplicates_and_keeps_message_delayed_by_a_year(live):
    live = LiveShop(live.shop, live.inboxes, live.root, files_per_batch=1)
    original = make_purchase(1, 1, 0, 0)
    resent = make_purchase(2, 1, 0, 0)
    delayed = make_purchase(3, None, 0, -365 * 1_440, montant=" n/a ")
    for rows in ([original, original], [original, resent], [delayed, resent]):
        deliver(live, PURCHASE_FEED, *rows)
    catch_up(live, "landing")
    assert_same_rows(
        live.landing().stored(),
        [
            (*original, NOON.date()),
            (*resent, NOON.date()),
            (*delayed, date(2024, 3, 29)),
        ],
    )


def test_polling_stream_processes_new_files_until_stopped(spark, live):
    def deliver_then_stop_queries():
        try:
            deliver(live, PURCHASE_FEED, make_purchase(1, 1, 0, 0))
            deadline = time.monotonic() + 120
            while live.baskets().stored().isEmpty() and time.monotonic() < deadline:
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()

    stages = live.stages(live.wire(["baskets"]))
    run_concurrently(
        spark,
        lambda: runner.run(spark, stages, every="1 second"),
        deliver_then_stop_queries,
    )
    assert collect_rows(live.baskets().stored()) == [(1, at(0), at(0), 1, 10.0)]
