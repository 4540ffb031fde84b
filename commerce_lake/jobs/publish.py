"""Publish the gold marts as serving tables."""

import hashlib
import logging
import time
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from commerce_lake.concurrency import run_concurrently
from commerce_lake.jobs.layers import MixedBuildsError, sum_revenue
from commerce_lake.jobs.retries import with_retries
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans.gold import Marts
from commerce_lake.schemas import (
    CLIENT_SUMMARY,
    COUNTRY_ANALYTICS,
    MARTS,
    MONTHLY_SALES,
    PRODUCT_ANALYTICS,
    Table,
    by_label,
)
from commerce_lake.serving.dashboard import global_kpis, snapshot
from commerce_lake.sources.catalog import BuildInfo, DuplicateKeyError, ServingDatabase
from commerce_lake.sources.files import Files
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import distinct_partitions

SERVED_CLIENTS = replace(
    CLIENT_SUMMARY,
    name="clients_summary",
    partitioning=by_label("pays"),
    sorted_by=("montant_total",),
)
SERVED_PRODUCTS = replace(
    PRODUCT_ANALYTICS, name="products_analytics", sorted_by=("revenu_total",)
)
SERVING_TABLES = (SERVED_CLIENTS, SERVED_PRODUCTS, MONTHLY_SALES, COUNTRY_ANALYTICS)
# Publish report columns that vary between runs.
RUN_DETAILS = ("error", "failed_reads", "elapsed_time_seconds", "total_seconds")
DASHBOARD_METRICS = {
    "chiffre_affaires": "double",
    "top_pays": "string",
    "top_produit": "string",
}

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """Result of publishing one serving table. The status is ``loaded``, ``empty`` or ``failed``."""

    collection: str
    status: str
    documents_inserted: int
    documents_present: int
    error: str | None
    failed_reads: int
    elapsed_time_seconds: float


class AppendResult(NamedTuple):
    """Result of an attempt to append one load. The status is ``appended`` or ``refused``."""

    status: str
    documents_offered: int
    conflicting_keys: int
    documents_inserted: int
    documents_present: int
    revenue: float


def _publish_mart(
    lake: Lake, database: ServingDatabase, build: str, mart: Table, served: Table
) -> PublishResult:
    timer_start, read_errors = time.monotonic(), []

    def read_mart() -> tuple[DataFrame, str | None]:
        try:
            df = lake.gold.read_as_stored(mart)
            return df, df.agg(F.max("processed_at").cast("string")).first()[0]
        except Exception as exc:
            read_errors.append(exc)
            raise

    try:
        df, run_time = with_retries(read_mart)
        inserted_count = database.replace(served, df, BuildInfo(build, run_time))
        status, error = "loaded" if inserted_count else "empty", None
    except Exception as exc:
        log.error("could not publish %s: %s", mart.name, exc)
        inserted_count, status, error = 0, "failed", str(exc)
    row_count = database.count(served.name)
    elapsed = time.monotonic() - timer_start
    return PublishResult(
        served.name, status, inserted_count, row_count, error, len(read_errors), elapsed
    )


def _compute_build_id(lake: Lake) -> str:
    """Return an ID that changes whenever any stored mart is rewritten."""
    files = Files(lake.spark)
    fingerprints = [
        files.fingerprint(path)
        for path in map(lake.gold.path, MARTS)
        if files.exists(path)
    ]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]


def publish_marts(
    lake: Lake, database: ServingDatabase, build: str | None = None
) -> DataFrame:
    """Overwrite each serving table with its gold mart, and report results and durations.

    Clients are partitioned by country and sorted by spend, and products are sorted by revenue. Each
    table records its ``build`` ID. Failed reads are retried. A mart that remains unreadable or has
    duplicate keys fails without affecting the others, leaving its serving table unchanged.
    """
    timer_start = time.monotonic()
    publish = partial(_publish_mart, lake, database, build or _compute_build_id(lake))
    results = run_concurrently(
        lake.spark, *(partial(publish, *pair) for pair in zip(MARTS, SERVING_TABLES))
    )
    inserted_counts = [result.documents_inserted for result in results]
    totals = (
        sum(count > 0 for count in inserted_counts),
        sum(inserted_counts),
        time.monotonic() - timer_start,
    )
    return literal_table(
        lake.spark,
        [(*result, *totals) for result in results],
        "collection string, status string, documents_inserted bigint, documents_present bigint, "
        "error string, failed_reads int, elapsed_time_seconds double, "
        "collections_loaded bigint, total_documents bigint, total_seconds double",
    )


def read_served_marts(database: ServingDatabase, country: str | None = None) -> Marts:
    """Read the published marts, restricting clients to the ``country`` partition if given."""
    marts = Marts(*(database.read(table.name) for table in SERVING_TABLES))
    if not country:
        return marts
    partitions = distinct_partitions(
        SERVED_CLIENTS, literal_table(database.spark, [(country,)], "pays string")
    )
    country_clients = database.store(SERVED_CLIENTS).read(SERVED_CLIENTS, partitions)
    return marts._replace(client_summary=country_clients.filter(col("pays") == country))


def read_consistent_marts(database: ServingDatabase) -> Marts:
    """Read published marts for cross-mart queries; raise ``MixedBuildsError`` if builds differ."""
    builds_before = [database.build_of(table) for table in SERVING_TABLES]
    marts = Marts(*(database.store(table).read(table) for table in SERVING_TABLES))
    # Check the builds again after reading to detect a concurrent publish.
    builds = {*builds_before, *map(database.build_of, SERVING_TABLES)}
    if None in builds or any(len(set(values) - {None}) > 1 for values in zip(*builds)):
        raise MixedBuildsError(
            f"the tables of {database.name} hold different builds; publish again"
        )
    return marts


def publish_and_report(
    lake: Lake, database: ServingDatabase, build: str | None = None
) -> DataFrame:
    """Run ``publish_marts`` and add each table's resulting ``build`` and ``revenue`` to the report.

    Also adds the ``DASHBOARD_METRICS``, which are null if the tables hold different builds.
    """
    report = publish_marts(lake, database, build)
    summaries = union_by_name(
        database.store(table)
        .read(table)
        .agg(
            lit(table.name).alias("collection"),
            lit((database.build_of(table) or BuildInfo(None)).name)
            .cast("string")
            .alias("build"),
            sum_revenue(table),
        )
        for table in SERVING_TABLES
    )
    try:
        clients, products, _, countries = read_consistent_marts(database)
        kpis = global_kpis(clients, countries, products).first()
    except MixedBuildsError:
        kpis = dict.fromkeys(DASHBOARD_METRICS)
    metric_cols = {
        name: lit(kpis[name]).cast(dtype) for name, dtype in DASHBOARD_METRICS.items()
    }
    return report.join(summaries, "collection").withColumns(metric_cols)


def build_served_dashboard(database: ServingDatabase) -> DataFrame:
    """Build the dashboard panels from the serving tables, which must share the same build."""
    return snapshot(read_consistent_marts(database))


def append_load(database: ServingDatabase, table: Table, df: DataFrame) -> AppendResult:
    """Append rows to a serving table, rejecting the whole load on any duplicate key."""
    try:
        inserted_count = database.append(table, df)
        result = ("appended", inserted_count, 0, inserted_count)
    except DuplicateKeyError as exc:
        log.warning("refused a load for %s: %s", table.name, exc)
        result = ("refused", *exc.check, 0)
    totals = database.read(table.name).agg(F.count("*"), sum_revenue(table)).first()
    return AppendResult(*result, *totals)
