"""Test retries and restarts of the bronze-to-gold pipeline."""

from datetime import datetime

import pytest

from commerce_lake.jobs import resumable
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import MARTS
from commerce_lake.sources.lake import Lake, Layer
from commerce_lake.sql_definitions import get_query_sql
from tests.comparison import assert_matches_sql
from tests.shops import add_line_numbers, write_shop
from tests.support import collect_rows

TABLE_NAMES = [table.name for table in resumable.BUILD_ORDER]


def inject_write_failures(monkeypatch, table_name: str, times: int) -> list[str]:
    """Make the first `times` writes to a table fail after writing one row.

    Return a list that records the table name of every write attempt.
    """
    attempts, original_write = [], Layer.write

    def flaky_write(layer, table, df):
        attempts.append(table.name)
        if table.name == table_name and attempts.count(table_name) <= times:
            original_write(layer, table, df.limit(1))
            raise OSError("the disk went away")
        return original_write(layer, table, df)

    monkeypatch.setattr(Layer, "write", flaky_write)
    return attempts


@pytest.mark.parametrize("stop_at", ["achats", "product_analytics"])
def test_restart_resumes_from_failed_table(
    spark, odd_shop, tmp_path, monkeypatch, stop_at
):
    lake = Lake(spark, str(tmp_path))
    attempts = inject_write_failures(monkeypatch, stop_at, times=3)
    with pytest.raises(OSError):
        resumable.run(lake, Shop(spark, odd_shop))
    completed = TABLE_NAMES[: TABLE_NAMES.index(stop_at)]
    pending = TABLE_NAMES[TABLE_NAMES.index(stop_at) :]
    assert attempts == completed + [stop_at] * 3

    num_attempts = len(attempts)
    assert (
        resumable.run(lake, Shop(spark, odd_shop, run_time=datetime(2030, 1, 1)))
        == pending
    )
    assert attempts[num_attempts:] == pending
    run_by_table = dict(
        collect_rows(
            resumable.build_completion_report(lake), "table_name", "written_by_run"
        )
    )
    assert run_by_table == dict.fromkeys(completed, 1) | dict.fromkeys(pending, 2)
    for mart in MARTS:
        assert_matches_sql(lake.gold.read(mart), get_query_sql(mart.name), odd_shop)


def test_retries_two_failures_and_rebuilds_only_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    shop = Shop(spark, write_shop(tmp_path / "data"))
    inject_write_failures(monkeypatch, "clients", times=2)
    assert resumable.run(lake, shop) == TABLE_NAMES
    assert resumable.run(lake, shop) == []
    write_shop(
        tmp_path / "data", raw_clients=add_line_numbers([(1, None, None, None, None)])
    )
    assert resumable.run(lake, shop) == TABLE_NAMES
