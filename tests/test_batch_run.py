"""Test the batch run on a small dirty export against hand-calculated results."""

import gzip
import json
from datetime import datetime

import pytest

from commerce_lake.cli import main
from commerce_lake.jobs import bronze, elt, layers
from commerce_lake.schemas import BRONZE, MONTHLY_SALES, PURCHASES
from commerce_lake.serving import endpoints
from commerce_lake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.shops import CLIENT_HEADER, PURCHASE_HEADER
from tests.support import collect_rows, session_settings

RUN_TIME = datetime(2024, 4, 10, 12)

# Synthetic clients, with deliberately dirty lines.
CLIENT_LINES = [
    '1," ann o\'brien "," Ann@Example.COM ",2024-01-01," france "',
    "2,JEAN-LUC ROY,not-an-email,2024-04-10,UK",
    "001,Second Copy,copy@example.com,2020-01-01,Spain",
    "3,cy lee,,bad,FRANCE",
    "4,dee fox,dee@example.org,2024-03-31,italy",
    "5,eli kim,eli@example.net,2024-04-20,",
    "REF-6,no id,,,",
]
PURCHASE_LINES = [
    '10,1,2024-01-15 10:00:00,100.00," phone "',
    "11,1,2024-01-20 11:00:00,50.25,LAPTOP",
    "10,1,2024-01-16 10:00:00,999.00,Tablet",
    "12,2,2024-02-29 09:00:00,30.00,mouse",
    "13,2,2024-02-01 09:00:00,-5,Mouse",
    "13,2,2024-02-01 09:00:00,5.00,Mouse",
    "14,99,2024-02-02 09:00:00,70.00,Phone",
    "15,3,bad,20.00,Phone",
    "16,3,2024-02-10 08:00:00,abc,Phone",
    "17,5,2024-02-11 08:00:00,30.00,Laptop",
    "18,3,2024-03-05 08:00:00,10.00,",
    "19,1,2024-03-06 08:00:00,0,Mouse",
    "20,1,2024-03-07 08:00:00,NaN,Mouse",
    '21,1,"2024-03-07 08:00:00,1.00,Mouse',
]
ROW_COUNTS = [
    ("bronze", "clients", 7, 7, 0, None),
    ("bronze", "achats", 14, 13, 1, None),
    ("silver", "clients", 7, 5, 2, None),
    ("silver", "achats", 13, 6, 7, 240.25),
    ("gold", "client_summary", None, 5, None, 240.25),
    ("gold", "product_analytics", None, 3, None, 230.25),
    ("gold", "monthly_sales", None, 3, None, 220.25),
    ("gold", "country_analytics", None, 3, None, 210.25),
]


def write_sources(directory, clients=CLIENT_LINES, purchases=PURCHASE_LINES) -> str:
    (directory / "clients.csv").write_text(
        "\r\n".join(["\ufeff" + CLIENT_HEADER, *clients]), "utf-8"
    )
    (directory / "achats.csv").write_text(
        "\n".join([PURCHASE_HEADER, *purchases]), "utf-8"
    )
    return str(directory)


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("my sources"))


@pytest.fixture(scope="module")
def lake(spark, sources, tmp_path_factory):
    """Return a lake built twice: first from unrelated data, then from the test sources."""
    built_lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    previous_sources = write_sources(
        tmp_path_factory.mktemp("other"), ["8,old"], ["1,8,2020-01-01 00:00:00,5,x"]
    )
    elt.run(built_lake, previous_sources, RUN_TIME)
    assert elt.run(built_lake, sources, RUN_TIME).status == "success"
    return built_lake


def test_row_counts_reconcile_and_exclude_previous_run(lake):
    assert_same_rows(elt.build_row_count_report(lake), ROW_COUNTS)


def test_every_run_is_logged_with_row_counts(spark, lake):
    run_log = spark.read.parquet(f"{lake.root}/{elt.RUN_LOG}").filter(
        "duration_seconds > 0"
    )
    runs = run_log.groupBy("started_at", "status").count()
    assert collect_rows(runs, "status", "count") == [("success", len(ROW_COUNTS))] * 2


def test_id_is_dropped_when_first_occurrence_is_invalid(lake):
    assert_same_rows(
        lake.silver.read(PURCHASES).select("id_achat"), zip([10, 11, 12, 15, 17, 18])
    )


def test_unreadable_lines_and_ids_are_quarantined(lake):
    lines, ids = map(
        lake.quarantine.read, (bronze.UNREADABLE_LINES, bronze.UNREADABLE_IDS)
    )
    assert collect_rows(lines, "source_file", "row_no", "status", "line_text") == [
        ("achats.csv", 14, "malformed", PURCHASE_LINES[-1])
    ]
    assert collect_rows(ids, "dataset", "fields") == [
        ("clients", ["REF-6", "no id", None, None, None])
    ]


def test_client_mart(lake):
    summary = layers.read_stored_marts(lake).client_summary.drop(
        "email", "date_inscription", "processed_at", "premier_achat", "dernier_achat"
    )
    assert sorted(collect_rows(summary.drop("montant_min", "montant_max"))) == [
        (1, "Ann O'Brien", "France", True, 2, 150.25, 75.12, "Laptop", 100, 548.41),
        (2, "Jean-Luc Roy", "Uk", False, 1, 30.0, 30.0, "Mouse", 0, 10_950.0),
        (3, "Cy Lee", "France", False, 2, 30.0, 15.0, "Phone", None, None),
        (4, "Dee Fox", "Italy", True, 0, 0.0, 0.0, None, 10, 0.0),
        (5, "Eli Kim", None, True, 1, 30.0, 30.0, "Laptop", -10, -1_095.0),
    ]


@pytest.mark.parametrize(
    ("route", "expected"),
    [
        (
            "/products",
            [
                (1, "Phone", 2, 120.0, 60.0, 2, 52.12, 3),
                (2, "Laptop", 2, 80.25, 40.12, 2, 34.85, 3),
                (3, "Mouse", 1, 30.0, 30.0, 1, 13.03, 3),
            ],
        ),
        (
            "/sales/monthly",
            [
                (1, "2024-01", 2, 150.25, 75.12, 1, "Phone", 3),
                (2, "2024-02", 2, 60.0, 30.0, 2, "Laptop", 3),
                (3, "2024-03", 1, 10.0, 10.0, 1, None, 3),
            ],
        ),
        (
            "/sales/by-country",
            [
                (1, "France", 4, 180.25, 45.06, 2, 2, 90.12, 100.0),
                (2, "Uk", 1, 30.0, 30.0, 1, 1, 30.0, 100.0),
                (3, "Italy", 0, 0.0, None, 0, 1, 0.0, 0.0),
            ],
        ),
        ("/kpis", [(5, 6, 240.25, 40.04, "France", "Phone")]),
    ],
)
def test_endpoint_responses_from_stored_marts(lake, route, expected):
    assert (
        collect_rows(endpoints.handle_request(layers.read_stored_marts(lake), route))
        == expected
    )


def test_all_missing_sources_are_reported_before_any_write(spark, tmp_path):
    (tmp_path / "achats").mkdir()
    with pytest.raises(FileNotFoundError, match=r"clients\.csv, .*achats$"):
        elt.run(Lake(spark, str(tmp_path / "lake")), str(tmp_path), RUN_TIME)
    assert not (tmp_path / "lake").exists()


def test_sources_with_only_spark_ignored_files_leave_lake_unchanged(lake, tmp_path):
    for name in ("clients/_SUCCESS", "clients/.keep", "achats/_temporary/part-0"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("no data")
    with pytest.raises(FileNotFoundError, match=r"clients, .*achats$"):
        elt.run(lake, str(tmp_path), RUN_TIME)
    assert_same_rows(elt.build_row_count_report(lake), ROW_COUNTS)


def test_fields_are_unquoted_and_otherwise_unchanged(spark, tmp_path):
    # Synthetic edge cases and deliberately malformed lines.
    cases = {
        '"1","x, y","say ""hi""","", z ': ("ok", "1", "x, y", 'say "hi"', None, " z "),
        '2,a"b, "c",N/A': ("ok", "2", 'a"b', ' "c"', "N/A", None),
        '"""",' + "é" * 100_000: ("ok", '"', "é" * 100_000, None, None, None),
        ",,,,": ("ok", *[None] * 5),
        ",,,,,": ("malformed", *[None] * 5),
        '3,"open': ("malformed", *[None] * 5),
        '4,"a"b': ("malformed", *[None] * 5),
    }
    target = Lake(spark, str(tmp_path / "lake"))
    bronze.ingest(target, write_sources(tmp_path, ["", " \t", *cases], []))
    ingested = (
        bronze.read_ingested_lines(target)
        .orderBy("row_no")
        .drop("dataset", "source_file")
    )
    assert collect_rows(ingested) == [
        (row_no, *parsed) for row_no, parsed in enumerate(cases.values(), start=1)
    ]


def test_multi_line_option_parses_quoted_line_breaks(spark, tmp_path):
    target = Lake(spark, str(tmp_path / "lake"))
    records = ['1,"two\r\nlines, ""x""", e ,,p', "2,short", "3,b,c,d,e,f"]
    bronze.ingest(target, write_sources(tmp_path, records, []), multi_line=True)
    ingested = (
        bronze.read_ingested_lines(target)
        .orderBy("row_no")
        .drop("dataset", "source_file")
    )
    assert collect_rows(ingested) == [
        (1, "ok", "1", 'two\nlines, "x"', " e ", None, "p"),
        (2, "ok", "2", "short", None, None, None),
        (3, "malformed", *[None] * 5),
    ]


def test_row_order_is_preserved_across_splits_part_files_and_compression(
    spark, tmp_path
):
    write_sources(tmp_path)
    parts_dir = tmp_path / "achats" / "b large"
    parts_dir.mkdir(parents=True)
    lines = [f"{n},1,x,1,{'p' * (n % 50)}\n" + "\n" * (n % 3) for n in range(900)]
    (parts_dir.parent / "a.csv").write_text(
        "\n" * 3_000 + PURCHASE_HEADER + "\n" + "".join(lines[:300])
    )
    (parts_dir / "part-1").write_text(PURCHASE_HEADER + "\n" + "".join(lines[300:500]))
    (parts_dir / "part-2").write_text("".join(lines[500:800]))
    (parts_dir.parent / "c.csv").write_text("id;other\n1;2\n")
    compressed = gzip.compress("".join([PURCHASE_HEADER, "\n", *lines[800:]]).encode())
    (parts_dir.parent / "d+.csv.gz").write_bytes(compressed)

    target = Lake(spark, str(tmp_path / "lake"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        bronze.ingest(target, str(tmp_path))
    ingested = target.bronze.read(BRONZE["achats"]).orderBy("line_no")
    ids_by_source = {
        "a.csv": range(300),
        "b large": range(300, 800),
        "d+.csv.gz": range(800, 900),
    }
    assert collect_rows(ingested, "source_file", "row_no", "id_achat") == [
        (name, row_no, str(n))
        for name, ids in ids_by_source.items()
        for row_no, n in enumerate(ids, start=1)
    ]
    assert collect_rows(target.quarantine.read(bronze.UNREADABLE_LINES), "status") == [
        ("bad_header",)
    ]


def test_cli_runs_publishes_and_serves_requests(spark, sources, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path)]
    assert main(["run", "--sources", sources, "--skip-validation", *lake_args]) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[0])["status"] == "success"

    serving_args = [*lake_args, "--database", "command_line"]
    assert main(["publish", *serving_args]) == 0
    assert main(["get", "/clients", "--pays", "Uk", *serving_args]) == 0
    assert "Jean-Luc Roy" in capsys.readouterr().out

    assert (
        main(
            ["get", "/products", "--output", str(tmp_path / "products"), *serving_args]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "products")).count() == 3
    assert main(["dashboard", *serving_args]) == 0
    assert (
        json.loads(capsys.readouterr().out.splitlines()[0])["label"] == "total_clients"
    )

    assert main(["get", "/clients", "--page", "0", *serving_args]) == 1
    assert main(["ingest", "--sources", str(tmp_path / "nowhere"), *lake_args]) == 1
    assert "missing sources" in capsys.readouterr().err

    stored_lake = Lake(spark, str(tmp_path))
    layers.store_mart(stored_lake, MONTHLY_SALES, RUN_TIME)
    with pytest.raises(RuntimeError, match="different builds"):
        layers.read_stored_marts(stored_lake)
