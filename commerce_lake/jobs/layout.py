"""Storage layout of the client mart, optimized for filtering by country and spend.

Partitioning by country enables partition pruning, and sorting by spend enables data skipping via
Parquet statistics within a partition. Together they serve the purpose of secondary indexes.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commerce_lake.schemas import CLIENT_SUMMARY, by_label
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import partition_name, distinct_partitions

TABLE_FOLDER = "clients_by_country"
_CLIENTS_BY_COUNTRY = replace(CLIENT_SUMMARY, partitioning=by_label("pays"))


def write_by_country(client_summary: DataFrame, base_dir: str) -> None:
    """Overwrite the table, range-partitioning large countries by spend for parallel writes."""
    (
        client_summary.withColumn("country", partition_name(_CLIENTS_BY_COUNTRY))
        .repartitionByRange("country", "montant_total", "id_client")
        .sortWithinPartitions("country", "montant_total")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("country")
        .parquet(f"{base_dir}/{TABLE_FOLDER}")
    )


def _read_partitioned_table(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = f"{CLIENT_SUMMARY.ddl}, country string"
    return spark.read.schema(schema).parquet(f"{base_dir}/{TABLE_FOLDER}")


def read_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the clients from all partitions."""
    return _read_partitioned_table(spark, base_dir).drop("country")


def read_country(spark: SparkSession, base_dir: str, country: str | None) -> DataFrame:
    """Read a single country's partition. Pass ``None`` for clients without a country."""
    (partition,) = distinct_partitions(
        _CLIENTS_BY_COUNTRY, literal_table(spark, [(country,)], "pays string")
    )
    return (
        _read_partitioned_table(spark, base_dir)
        .filter(col("country") == partition)
        .drop("country")
    )
