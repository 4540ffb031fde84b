"""Read the shop's CSV exports line by line, so that every line is accounted for.

Spark's CSV reader silently repairs bad quoting, cannot reject a single file for an invalid header
and provides no line numbers. Files are therefore scanned as text, which is equally splittable, and
fields are parsed with column expressions. A quoted line break counts as an unclosed quote unless
``multi_line`` is set, in which case Spark's reader finds record boundaries, with one task per file.

In a source folder, a dataset is either ``<dataset>.csv`` or a folder ``<dataset>/`` of CSV files,
read in name order. A subfolder is treated as one multipart file, also read in name order.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    element_at,
    first,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    to_csv,
    transform,
    url_decode,
    when,
)

from commerce_lake.operators.keys import union_by_name
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.schemas import DATASETS
from commerce_lake.sources.files import Files
from commerce_lake.sources.scratch import materialize_as_table

OK = "ok"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"
FIELDS_PER_LINE = 5

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{0,{FIELDS_PER_LINE - 1}}}\z"
_BYTE_ORDER_MARK = "\ufeff"


def source_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the expected path of each dataset in a source folder."""
    files = Files(spark)
    folders = {dataset: f"{folder}/{dataset}" for dataset in DATASETS}
    return {
        name: path if files.exists(path) else f"{path}.csv"
        for name, path in folders.items()
    }


def require_sources(spark: SparkSession, folder: str) -> None:
    """Raise a single error listing all missing datasets, if there are any."""
    files = Files(spark)
    paths = source_paths(spark, folder).values()
    missing = [path for path in paths if not files.holds_data(path)]
    if missing:
        raise FileNotFoundError(f"missing sources: {', '.join(missing)}")


def _is_blank(column: str) -> Column:
    return btrim(column, lit(" \t")) == ""


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records into a text ``value`` column; a record may span multiple lines."""
    names = [f"field_{n}" for n in range(FIELDS_PER_LINE)]
    records = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in (*names, "unparsed")),
        columnNameOfCorruptRecord="unparsed",
        multiLine=True,
        escape='"',
        recursiveFileLookup=True,
    )
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return records.withColumn(
        "value", coalesce("unparsed", to_csv(struct(*names), options))
    )


def _scan(spark: SparkSession, dataset: str, path: str, multi_line: bool) -> DataFrame:
    depth = len(re.split("/+", Files(spark).qualified(path)))
    if multi_line:
        lines = _read_multiline_records(spark, path)
    else:
        lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.filter(~_is_blank("value")).select(
        lit(dataset).alias("dataset"),
        lit(depth).alias("depth"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_no"),
        col("value").alias("line_text"),
        col("value").rlike(_RECORD).alias("is_record"),
    )


def read_data_lines(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Read every non-blank data line with its ``dataset``, ``source_file`` and ``header``.

    ``row_no`` starts at 1 in each file and ``line_no`` orders the whole dataset. The scan assigns
    consecutive IDs within each input split, so only one summary row per split has to be sorted.
    ``is_record`` flags well-formed lines and is materialized to avoid revalidation downstream.
    """
    sources = source_paths(spark, folder).items()
    lines = materialize_as_table(
        union_by_name(_scan(spark, *source, multi_line) for source in sources)
    )

    path_segments = split("path", "/+")
    encoded_name = coalesce(
        get(path_segments, col("depth")), element_at(path_segments, -1)
    )
    splits = (
        lines.groupBy("dataset", "depth", "path", "split_start")
        .agg(
            count("*").alias("nb_lines"),
            F.min("scan_no").alias("first_scan_no"),
            min_by("line_text", "scan_no").alias("first_line"),
        )
        .withColumn(
            "source_file", url_decode(replace(encoded_name, lit("+"), lit("%2B")))
        )
    )
    dataset_window = Window.partitionBy("dataset").orderBy(
        "source_file", "path", "split_start"
    )
    file_window = Window.partitionBy("dataset", "source_file").orderBy(
        "path", "split_start"
    )
    end_scan_no = col("nb_lines") + col("first_scan_no")
    offsets = splits.select(
        "path",
        "split_start",
        "source_file",
        first("first_line").over(file_window).alias("header"),
        (F.sum("nb_lines").over(file_window) - end_scan_no).alias("to_row_no"),
        (F.sum("nb_lines").over(dataset_window) - end_scan_no).alias("to_line_no"),
    )
    numbered_lines = lines.join(
        materialize_as_table(offsets), ["path", "split_start"]
    ).select(
        "dataset",
        "source_file",
        (col("scan_no") + col("to_row_no")).alias("row_no"),
        (col("scan_no") + col("to_line_no")).alias("line_no"),
        "header",
        "line_text",
        "is_record",
    )
    return numbered_lines.filter(col("row_no") > 0)


def archived_data_lines(source_lines: DataFrame) -> DataFrame:
    """Return the data lines from a table of archived file lines, each with its ``header``."""
    file_key = ["dataset", "file_no"]
    lines = source_lines.filter(
        col("dataset").isin(*DATASETS) & ~_is_blank("line_text")
    )
    headers = lines.groupBy(*file_key).agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    with_header = salted_lookup(lines, headers, file_key, "inner", spread_by="line_no")
    data_lines = with_header.filter(col("line_no") > col("header_no")).drop("header_no")
    return data_lines.withColumn("is_record", col("line_text").rlike(_RECORD))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    text = when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
    return when(~field.isin("", '""'), text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column and, for valid lines, parsed ``fields``. Empty fields become null."""
    expected = lit(None)
    for dataset, fields in DATASETS.items():
        expected = when(col("dataset") == dataset, ",".join(fields)).otherwise(expected)
    is_valid_header = col("header").isin(
        expected, concat(lit(_BYTE_ORDER_MARK), expected)
    )

    line = col("line_text")
    status = (
        when(~is_valid_header, BAD_HEADER)
        .when(col("is_record"), OK)
        .otherwise(MALFORMED)
    )
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    return lines.withColumn("status", status).withColumn(
        "fields", when(col("status") == OK, transform(fields, _unquote))
    )
