"""Read and write tables as flat JSON Lines documents for loading into a document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, nanvl

from commerce_lake.schemas import Table

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def _nan_to_null(table: Table, df: DataFrame) -> DataFrame:
    double_cols = [
        column for column, dtype in table.fields.items() if dtype == "double"
    ]
    return table.conform(df).withColumns(
        {name: nanvl(name, lit(None)) for name in double_cols}
    )


def write_documents(table: Table, df: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/<table>``, writing every column; null and NaN become explicit nulls."""
    writer = _nan_to_null(table, df).write.options(**JSON_OPTIONS)
    writer.json(f"{folder}/{table.name}", mode="overwrite")


def export_documents(
    table: Table, df: DataFrame, connector: str, options: dict[str, str]
) -> None:
    """Append rows to an external store from the executors, using a Spark data source."""
    _nan_to_null(table, df).write.format(connector).options(**options).mode(
        "append"
    ).save()


def read_documents(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read documents as typed rows, plus a ``members`` map of their raw fields as strings."""
    lines = spark.read.text(f"{folder}/{table.name}")
    return lines.select(
        from_json("value", table.ddl, JSON_OPTIONS).alias("document"),
        from_json("value", "map<string, string>").alias("members"),
    ).select("document.*", "members")
