"""Command-line interface with one subcommand per job. Paths can be any URI Spark supports."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from commerce_lake.incremental import (
    compaction,
    mart_refresh,
    serving_sync,
    silver_loads,
)
from commerce_lake.jobs import (
    bronze,
    elt,
    erasure,
    layers,
    layout,
    publish,
    resumable,
    snapshots,
)
from commerce_lake.plans.shop import Shop
from commerce_lake.quality import repairs
from commerce_lake.registry import all_queries
from commerce_lake.schemas import (
    BRONZE,
    CLIENT_FEED,
    CLIENT_SUMMARY,
    ERASURE_REQUESTS,
    PURCHASE_FEED,
    PURCHASES,
)
from commerce_lake.serving import endpoints, listings
from commerce_lake.session import build_session
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.documents import write_documents
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.loads import LoadStore
from commerce_lake.streaming import runner
from commerce_lake.streaming.jobs import STREAM_JOBS, LiveShop

MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_result(df: DataFrame, output_dir: str | None = None) -> None:
    """Write all rows as Parquet to a new directory, or print JSON Lines if none is given."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        lines = df.select(to_json(struct("*"), {"ignoreNullFields": False}))
        for (line,) in lines.toLocalIterator():
            print(line)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _open_serving_database(
    spark: SparkSession, args: argparse.Namespace
) -> ServingDatabase:
    database = ServingDatabase(spark, args.database, f"{args.lake}/serving")
    database.attach(publish.SERVING_TABLES)
    return database


def run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the CSV sources, then rebuild bronze, silver and gold."""
    lake = Lake(spark, args.lake)
    report = elt.run(
        lake, args.sources, args.run_time, args.skip_validation, args.multi_line
    )
    summary = {
        "status": report.status,
        "started_at": report.started_at.isoformat(timespec="seconds"),
        "duration_seconds": round(report.duration_seconds, 2),
    }
    print(json.dumps(summary))
    _show(report.counts)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the CSV sources into bronze."""
    lake = Lake(spark, args.lake)
    bronze.ingest(lake, args.sources, multi_line=args.multi_line)
    _show(bronze.read_ingested_lines(lake).groupBy("dataset", "status").count())


def build_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver from bronze, or from the raw tables in a data directory."""
    lake = Lake(spark, args.lake)
    if args.data:
        shop = Shop(spark, args.data)
        raw_tables = [shop.raw_clients(), shop.raw_purchases()]
        layers.store_silver(lake, *raw_tables, args.run_time)
    else:
        raw_tables = [lake.bronze.read(table) for table in BRONZE.values()]
        elt.build_silver_from_bronze(lake, args.run_time)
    _show(layers.build_silver_report(lake, *raw_tables))


def build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the four marts from the stored silver tables."""
    lake = Lake(spark, args.lake)
    layers.store_gold(lake, args.run_time)
    _show(layers.build_gold_report(lake))


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver and gold from a data directory, skipping work a previous run completed."""
    lake = Lake(spark, args.lake)
    resumable.run(lake, Shop(spark, args.data, args.run_time))
    _show(resumable.build_completion_report(lake))


def publish_marts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the stored marts as serving tables; the exit status is 1 if any failed."""
    report = publish.publish_marts(
        Lake(spark, args.lake), _open_serving_database(spark, args)
    )
    _show(report)
    return 0 if report.filter("status = 'failed'").isEmpty() else 1


def list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the serving tables with their row counts."""
    _show(_open_serving_database(spark, args).table_counts())


def get(spark: SparkSession, args: argparse.Namespace) -> None:
    """Handle one request, such as /clients or /kpis, using the serving tables."""
    database = _open_serving_database(spark, args)
    if args.route == endpoints.KPIS:
        marts = publish.read_consistent_marts(database)
    else:
        marts = publish.read_served_marts(database, args.pays)
    arg_values = {name: getattr(args, name) for name in endpoints.PARAMETERS}
    parameters = {
        name: value for name, value in arg_values.items() if value is not None
    }
    _write_result(
        endpoints.handle_request(marts, args.route, **parameters), args.output
    )
    if args.route == endpoints.CLIENT_LIST:
        _write_result(listings.client_total(marts.client_summary, args.pays))


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the dashboard's panels from the serving tables, unless these hold different builds."""
    _write_result(
        publish.build_served_dashboard(_open_serving_database(spark, args)), args.output
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a data directory's erasure requests and list stale paths that still hold the data."""
    requests = Shop(spark, args.data).read(ERASURE_REQUESTS)
    lake = Lake(spark, args.lake)
    stale_dirs = erasure.erase(
        lake, _open_serving_database(spark, args), requests, args.run_time
    )
    print(json.dumps({"folders_to_remove": stale_dirs}))


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair purchases whose amount or date uses another format, and merge them into silver."""
    lake = Lake(spark, args.lake)
    if args.data:
        raw_purchases = Shop(spark, args.data).raw_purchases()
    else:
        raw_purchases = bronze.read_rows_with_typed_ids(lake, PURCHASES.name)
    _show(repairs.repair(lake, raw_purchases, args.run_time).groupBy("action").count())


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill monthly client snapshots from silver, for all months by default."""
    backfilled = snapshots.backfill(
        Lake(spark, args.lake), args.run_time, args.first, args.last
    )
    _write_result(backfilled.groupBy("annee_mois").count().orderBy("annee_mois"))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the incremental silver purchases and list superseded directories."""
    store = LoadStore(spark, f"{args.lake}/incremental")
    file_counts, stale_dirs = compaction.compact(store, silver_loads.STORED_PURCHASES)
    print(
        json.dumps(
            {"files_before_and_after": file_counts, "folders_to_remove": stale_dirs}
        )
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the client mart as JSON documents, or as Parquet laid out by country and spend."""
    clients = Lake(spark, args.lake).gold.read(CLIENT_SUMMARY)
    if args.form == "documents":
        write_documents(CLIENT_SUMMARY, clients, f"{args.lake}/exports")
    else:
        layout.write_by_country(clients, f"{args.lake}/exports")


def load_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the feeds into incremental silver, refresh its marts and sync the serving tables."""
    shop = Shop(spark, args.data, args.run_time)
    lake = Lake(spark, args.lake)
    clients, client_feed = map(
        lake.without_erased, (shop.raw_clients(), shop.read(CLIENT_FEED))
    )
    store = LoadStore(spark, f"{args.lake}/incremental")
    stored_ids = store.read(silver_loads.STORED_CLIENTS).select("id_client")
    if not lake.only_erased(stored_ids).isEmpty():
        raise ValueError(
            f"{store.root} holds clients that were erased since; start it anew"
        )
    if not store.load_numbers():
        with store.load() as load:
            silver_loads.start(load, clients, shop.raw_purchases(), shop.run_time)
    with store.load() as load:
        silver_loads.apply_load(
            load, client_feed, shop.read(PURCHASE_FEED), shop.run_time
        )
    mart_refresh.refresh_all(store, shop.run_time)
    changes = serving_sync.sync_marts(_open_serving_database(spark, args), store)
    _show(changes.groupBy("action").count())


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming jobs on the inbox files until caught up, or indefinitely with --every."""
    shop = Shop(spark, args.data, args.run_time)
    live = LiveShop(
        shop, args.inboxes, f"{args.lake}/live", args.database, args.files_per_batch
    )
    runner.run(spark, live.stages(live.wire(args.jobs)), args.every)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query on a data directory, and preview the result or write it in full."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="commerce_lake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "sources": {
            "required": True,
            "help": "folder with the clients and achats CSV files",
        },
        "multi-line": {
            "action": "store_true",
            "help": "allow line breaks in quoted fields",
        },
        "data": {"required": True, "help": "folder with the raw tables as Parquet"},
        "lake": {"required": True, "help": "root folder of the lake"},
        "output": {"help": "a new folder for the whole result as Parquet"},
        "database": {"default": "serving", "help": "name of the serving database"},
        "run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "the time that stamps the rows; by default now",
        },
    }

    def add_command(
        name: str, action: Callable, *options: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **kwargs
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    add_command(
        "run", run_batch, "sources", "multi-line", "lake", "run-time"
    ).add_argument(
        "--skip-validation", action="store_true", help="do not check the sources first"
    )
    add_command("ingest", ingest, "sources", "multi-line", "lake")
    add_command("silver", build_silver, "lake", "run-time").add_argument(
        "--data", help=shared_options["data"]["help"]
    )
    add_command("gold", build_gold, "lake", "run-time")
    add_command("resume", resume, "data", "lake", "run-time")
    add_command("publish", publish_marts, "lake", "database")
    add_command("tables", list_tables, "lake", "database")
    add_command("export", export, "lake").add_argument(
        "form", choices=("documents", "by-country")
    )
    add_command("load", load_feeds, "data", "lake", "database", "run-time")
    add_command("compact", compact, "lake")
    add_command("dashboard", dashboard, "lake", "database", "output")
    add_command("erase", erase, "data", "lake", "database", "run-time")
    add_command("repair", repair, "lake", "run-time").add_argument(
        "--data", help=shared_options["data"]["help"]
    )

    backfill_parser = add_command("backfill", backfill, "lake", "run-time")
    backfill_parser.add_argument(
        "--first", type=_parse_month, default=date.min, help="a month, as 2024-01"
    )
    backfill_parser.add_argument(
        "--last", type=_parse_month, default=date.max, help="a month, as 2024-12"
    )

    get_parser = add_command("get", get, "lake", "database", "output")
    get_parser.add_argument("route", choices=endpoints.ROUTES)
    for name, param_type in endpoints.PARAMETERS.items():
        get_parser.add_argument(f"--{name.replace('_', '-')}", type=param_type)

    stream_parser = add_command(
        "stream", stream, "data", "lake", "database", "run-time"
    )
    stream_parser.add_argument("jobs", nargs="+", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inboxes", required=True, help="folder with a subfolder per feed"
    )
    stream_parser.add_argument("--every", help="trigger interval, such as '1 minute'")
    stream_parser.add_argument("--files-per-batch", type=int)

    query_help = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    query_parser = add_command(
        "query",
        query,
        "data",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument("--output", **shared_options["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(name)s %(message)s"
    )
    try:
        return (
            args.action(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
            or 0
        )
    except (
        AnalysisException,
        FileNotFoundError,
        ValueError,
        layers.MixedBuildsError,
    ) as error:
        print(json.dumps({"status": "failed", "error": str(error)}), file=sys.stderr)
        return 1
