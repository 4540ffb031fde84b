"""End-to-end batch pipeline, from source CSV files to the gold marts."""

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.dates import timestamp_literal
from commerce_lake.jobs import bronze, layers
from commerce_lake.jobs.retries import with_retries
from commerce_lake.operators.keys import union_by_name
from commerce_lake.schemas import BRONZE, CLIENTS, DATASETS, MARTS, PURCHASES, Table
from commerce_lake.sources.csv_files import require_sources
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.scratch import materialize

RUN_LOG = "runs"


@dataclass(frozen=True)
class RunReport:
    """Summary of a successful run. Failed runs raise instead of returning a report."""

    status: str
    started_at: datetime
    duration_seconds: float
    counts: DataFrame


def run(
    lake: Lake,
    source_dir: str,
    run_time: datetime,
    skip_validation: bool = False,
    multi_line: bool = False,
) -> RunReport:
    """Rebuild bronze, silver and gold, and append the report to the lake's run log.

    Publishing is a separate job.
    """
    started_at = datetime.now()
    timer_start = time.monotonic()
    if not skip_validation:
        require_sources(lake.spark, source_dir)
    with_retries(
        lambda: bronze.ingest(lake, source_dir, validate=False, multi_line=multi_line)
    )
    with_retries(lambda: build_silver_from_bronze(lake, run_time))
    with_retries(lambda: layers.store_gold(lake, run_time))

    counts = materialize(build_row_count_report(lake))
    report = RunReport("success", started_at, time.monotonic() - timer_start, counts)
    counts.select(
        lit(report.status).alias("status"),
        timestamp_literal(report.started_at).alias("started_at"),
        lit(report.duration_seconds).alias("duration_seconds"),
        "*",
    ).coalesce(1).write.parquet(f"{lake.root}/{RUN_LOG}", mode="append")
    return report


def build_silver_from_bronze(lake: Lake, run_time: datetime) -> None:
    """Build silver from the stored bronze tables, quarantining rows with unparseable IDs."""
    raw_clients, raw_purchases = (
        bronze.read_rows_with_typed_ids(lake, name) for name in DATASETS
    )
    run_concurrently(
        lake.spark,
        lambda: layers.store_silver(lake, raw_clients, raw_purchases, run_time),
        lambda: bronze.quarantine_unreadable_ids(lake),
    )


def build_row_count_report(lake: Lake) -> DataFrame:
    """Return input, output and filtered row counts, plus revenue, for each stored table."""
    null_col = lit(None)

    def summarize_table(
        layer: str, table: Table, rows_input: Column, revenue: Column
    ) -> DataFrame:
        df = getattr(lake, layer).read(table)
        return df.agg(count("*").alias("rows_output"), revenue.alias("revenue")).select(
            lit(layer).alias("layer"),
            lit(table.name).alias("table_name"),
            rows_input.cast("bigint").alias("rows_input"),
            "rows_output",
            (rows_input - col("rows_output")).alias("rows_filtered"),
            col("revenue").cast("double"),
        )

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    reports = []
    for table in (CLIENTS, PURCHASES):
        bronze_table = BRONZE[table.name]
        quarantined = lake.quarantine.read(bronze.UNREADABLE_LINES)
        line_count = col("rows_output") + count_rows(
            quarantined.filter(col("dataset") == table.name)
        )
        reports += [
            summarize_table("bronze", bronze_table, line_count, null_col),
            summarize_table(
                "silver",
                table,
                count_rows(lake.bronze.read(bronze_table)),
                layers.sum_revenue(table),
            ),
        ]
    return union_by_name(
        reports
        + [summarize_table("gold", m, null_col, layers.sum_revenue(m)) for m in MARTS]
    )
