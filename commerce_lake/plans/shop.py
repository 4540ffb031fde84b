"""Read a shop's raw tables from a directory and build the silver and gold plans from them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commerce_lake.concurrency import run_concurrently
from commerce_lake.plans import gold, silver
from commerce_lake.schemas import PURCHASE_FIELDS, RAW_CLIENTS, RAW_PURCHASES, Table
from commerce_lake.settings import SNAPSHOT_TIME
from commerce_lake.sources.scratch import materialize_as_table


@dataclass(frozen=True)
class Shop:
    """Query plans over the ``<name>.parquet`` input tables in ``data_dir``. Nothing is cached."""

    spark: SparkSession
    data_dir: str
    run_time: datetime = SNAPSHOT_TIME

    def path(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def raw_clients(self) -> DataFrame:
        return self.read(RAW_CLIENTS)

    def raw_purchases(self) -> DataFrame:
        return self.read(RAW_PURCHASES)

    def clients(self) -> DataFrame:
        return silver.clean_clients(self.raw_clients(), self.run_time)

    def purchases(self) -> DataFrame:
        client_ids = self.raw_clients().select("id_client").distinct()
        return silver.clean_purchases(self.raw_purchases(), client_ids, self.run_time)

    def sales(self) -> DataFrame:
        return silver.clean_sales(self.raw_purchases(), self.clients(), self.run_time)

    def client_summary(self) -> DataFrame:
        return gold.client_summary(self.clients(), self.purchases(), self.run_time)

    def client_summary_of(self, country: str) -> DataFrame:
        """Build the client mart for one country, filtering purchases before aggregation."""
        country_clients = materialize_as_table(
            self.clients().filter(col("pays") == country)
        )
        purchases = silver.clean_purchases(
            self.raw_purchases(), country_clients, self.run_time
        )
        return gold.client_summary(country_clients, purchases, self.run_time)

    def product_analytics(self) -> DataFrame:
        return gold.product_analytics(self.purchases(), self.run_time)

    def monthly_sales(self) -> DataFrame:
        return gold.monthly_sales(self.purchases(), self.run_time)

    def country_analytics(self) -> DataFrame:
        return gold.country_analytics(self.clients(), self.purchases(), self.run_time)

    def silver_once(self) -> tuple[DataFrame, DataFrame]:
        """Eagerly materialise silver clients and purchases for jobs that read them repeatedly."""
        clients, purchases = run_concurrently(
            self.spark,
            lambda: materialize_as_table(self.clients()),
            lambda: materialize_as_table(self.purchases().select(*PURCHASE_FIELDS)),
        )
        return clients, purchases

    def marts(self) -> gold.Marts:
        """Build all four marts from the same silver snapshot."""
        return gold.marts(*self.silver_once(), self.run_time)
