"""Ingest CSV exports into bronze and read them back with typed ids for silver."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.parsing import parse_integer
from commerce_lake.functions.text import is_missing
from commerce_lake.operators.keys import union_by_name
from commerce_lake.schemas import BRONZE, DATASETS, FILE_POSITION, Table
from commerce_lake.sources import csv_files
from commerce_lake.sources.lake import Lake

UNREADABLE_LINES = Table(
    "unreadable_lines",
    {"dataset": "string"} | FILE_POSITION | {"status": "string", "line_text": "string"},
)
UNREADABLE_IDS = Table(
    "unreadable_ids",
    {"dataset": "string"} | FILE_POSITION | {"fields": "array<string>"},
)


def ingest(
    lake: Lake, source_dir: str, validate: bool = True, multi_line: bool = False
) -> None:
    """Overwrite bronze with the raw CSV data in ``source_dir`` and quarantine malformed lines."""
    if validate:
        csv_files.require_sources(lake.spark, source_dir)
    lines = csv_files.parse_lines(
        csv_files.read_data_lines(lake.spark, source_dir, multi_line)
    )
    is_valid = col("status") == csv_files.OK

    def write_dataset(dataset: str) -> None:
        rows = lines.filter(is_valid & (col("dataset") == dataset))
        field_columns = {
            column: get("fields", index)
            for index, column in enumerate(DATASETS[dataset])
        }
        lake.bronze.write(BRONZE[dataset], rows.withColumns(field_columns))

    run_concurrently(
        lake.spark,
        *(partial(write_dataset, dataset) for dataset in DATASETS),
        lambda: lake.quarantine.write(UNREADABLE_LINES, lines.filter(~is_valid)),
    )


def read_ingested_lines(lake: Lake) -> DataFrame:
    """Return the last ingest's data lines from bronze and quarantine, with positional field names."""
    bronze_dfs = [
        lake.bronze.read(BRONZE[dataset]).select(
            lit(dataset).alias("dataset"),
            "source_file",
            "row_no",
            lit(csv_files.OK).alias("status"),
            *(
                col(column).alias(f"field_{n}")
                for n, column in enumerate(fields, start=1)
            ),
        )
        for dataset, fields in DATASETS.items()
    ]
    return union_by_name(
        [
            *bronze_dfs,
            lake.quarantine.read(UNREADABLE_LINES).drop("line_no", "line_text"),
        ]
    )


def _id_columns(dataset: str) -> list[str]:
    return [
        column
        for column, data_type in DATASETS[dataset].items()
        if data_type == "bigint"
    ]


def _has_readable_ids(dataset: str) -> Column:
    is_valid = lit(True)
    for raw_id in map(col, _id_columns(dataset)):
        is_valid &= is_missing(raw_id) | parse_integer(raw_id).isNotNull()
    return is_valid


def read_rows_with_typed_ids(lake: Lake, dataset: str) -> DataFrame:
    """Return bronze rows whose ids are all integers or missing, with the ids parsed for cleaning."""
    rows = lake.bronze.read(BRONZE[dataset]).filter(_has_readable_ids(dataset))
    typed_rows = rows.withColumns(
        {name: parse_integer(col(name)) for name in _id_columns(dataset)}
    )
    return typed_rows.select("line_no", *DATASETS[dataset])


def quarantine_unreadable_ids(lake: Lake) -> None:
    """Quarantine the bronze rows that ``read_rows_with_typed_ids`` filters out."""
    invalid_dfs = [
        lake.bronze.read(BRONZE[dataset])
        .filter(~_has_readable_ids(dataset))
        .select(
            lit(dataset).alias("dataset"),
            *FILE_POSITION,
            array(*fields).alias("fields"),
        )
        for dataset, fields in DATASETS.items()
    ]
    lake.quarantine.write(UNREADABLE_IDS, union_by_name(invalid_dfs))
