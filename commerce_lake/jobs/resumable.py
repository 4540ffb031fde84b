"""Bronze-to-gold pipeline that can resume after an interruption at any point.

A table is complete once its directory contains a completion marker. The marker is written after
the data and deleted with the directory on overwrite, so partial data is never marked complete.
It also stores input fingerprints, so tables built from stale inputs are rebuilt.
"""

import json
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from commerce_lake.jobs import layers
from commerce_lake.jobs.retries import with_retries
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import (
    CLIENTS,
    MARTS,
    PURCHASES,
    RAW_CLIENTS,
    RAW_PURCHASES,
    Table,
)
from commerce_lake.sources.files import Files
from commerce_lake.sources.lake import Lake, Layer

COMPLETION_MARKER_FILE = "_FINISHED.json"
BUILD_ORDER = (CLIENTS, PURCHASES, *MARTS)


class CompletionRecord(NamedTuple):
    """Run number, run timestamp and input fingerprints of a completed table."""

    run_no: int
    run_time: str
    inputs: list[str]


def _get_layer(lake: Lake, table: Table) -> Layer:
    return lake.gold if table in MARTS else lake.silver


def finished_record(lake: Lake, table: Table) -> CompletionRecord | None:
    """Return the table's completion record, or ``None`` if the table is missing or incomplete."""
    files = Files(lake.spark)
    path = f"{_get_layer(lake, table).path(table)}/{COMPLETION_MARKER_FILE}"
    return (
        CompletionRecord(**json.loads(files.read_text(path)))
        if files.exists(path)
        else None
    )


def _build_and_record(
    lake: Lake,
    table: Table,
    build: Callable[[datetime], None],
    record: CompletionRecord,
) -> None:
    build(datetime.fromisoformat(record.run_time))
    files = Files(lake.spark)
    table_dir = _get_layer(lake, table).path(table)
    temp_path = f"{table_dir}/_{uuid.uuid4().hex}"
    files.write_text(temp_path, json.dumps(record._asdict()))
    files.rename(temp_path, f"{table_dir}/{COMPLETION_MARKER_FILE}")


def _register_run(lake: Lake) -> int:
    files = Files(lake.spark)
    runs_dir = f"{lake.root}/_runs"
    run_no = max(map(int, files.names(runs_dir)), default=0) + 1
    files.write_text(f"{runs_dir}/{run_no:06d}", datetime.now().isoformat())
    return run_no


def run(lake: Lake, shop: Shop) -> list[str]:
    """Build any incomplete or stale tables, and return the names of the tables written.

    A resumed run reuses the original timestamp, so its output matches an uninterrupted run.
    """
    builders = {
        CLIENTS.name: lambda run_time: layers.store_clients(
            lake, shop.raw_clients(), run_time
        ),
        PURCHASES.name: lambda run_time: layers.store_purchases(
            lake, shop.raw_purchases(), run_time
        ),
    } | {mart.name: partial(layers.store_mart, lake, mart) for mart in MARTS}
    files = Files(lake.spark)
    fingerprints = [
        with_retries(partial(files.fingerprint, shop.path(table)))
        for table in (RAW_CLIENTS, RAW_PURCHASES)
    ]
    record = CompletionRecord(
        _register_run(lake), shop.run_time.isoformat(), fingerprints
    )

    written_tables = []
    for table in BUILD_ORDER:
        prev_record = with_retries(partial(finished_record, lake, table))
        if prev_record and prev_record.inputs == fingerprints and not written_tables:
            record = record._replace(run_time=prev_record.run_time)
        if not prev_record or (prev_record.inputs, prev_record.run_time) != (
            fingerprints,
            record.run_time,
        ):
            with_retries(
                partial(_build_and_record, lake, table, builders[table.name], record)
            )
            written_tables.append(table.name)
    return written_tables


def build_completion_report(lake: Lake) -> DataFrame:
    """Return each completed table's row count and revenue, and the run that wrote it."""
    return union_by_name(
        _get_layer(lake, table)
        .read(table)
        .agg(
            lit(table.name).alias("table_name"),
            lit(record.run_no).alias("written_by_run"),
            count("*").alias("nb_rows"),
            layers.sum_revenue(table),
        )
        for table in BUILD_ORDER
        if (record := finished_record(lake, table))
    )
