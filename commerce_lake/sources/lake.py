"""The batch lake: one Parquet folder per table, under bronze, silver, gold and quarantine."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.operators.id_sets import anti_join_by_id
from commerce_lake.operators.keys import semi_join
from commerce_lake.schemas import Table
from commerce_lake.sources.files import Files
from commerce_lake.sources.scratch import new_scratch_path

ERASED_CLIENTS = Table("erased_clients", {"id_client": "bigint"})


@dataclass(frozen=True)
class Layer:
    """A folder of tables that are updated by full refresh."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read with the inferred schema, so a missing column raises instead of becoming null."""
        return table.conform(self.spark.read.parquet(self.path(table)))

    def exists(self, table: Table) -> bool:
        return Files(self.spark).exists(self.path(table))

    def is_complete(self, table: Table) -> bool:
        return Files(self.spark).exists(f"{self.path(table)}/_SUCCESS")

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the table by applying ``transform``, which must be idempotent.

        The output is staged first. If a run fails while copying it back, the next run recovers
        from the staged data.
        """
        staging = Layer(self.spark, f"{self.folder}/staging")
        if staging.is_complete(table) and not self.is_complete(table):
            self.write(table, staging.read(table))
        return self.write(table, staging.write(table, transform(self.read(table))))

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return its stored rows."""
        table.conform(df).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)


class Lake:
    """The layers under one root, which can be any URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = Layer(spark, f"{root}/bronze")
        self.silver = Layer(spark, f"{root}/silver")
        self.gold = Layer(spark, f"{root}/gold")
        self.quarantine = Layer(spark, f"{root}/quarantine")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def note_erased(self, clients: DataFrame) -> None:
        """Add client IDs to the persistent erasure list; no table may contain these clients."""
        new_ids = self.without_erased(
            ERASED_CLIENTS.conform(clients).dropna().distinct()
        )
        new_ids.write.parquet(f"{self.root}/{ERASED_CLIENTS.name}", "append")

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``id_client`` is not on the erasure list."""
        erased_ids = self._erased()
        return (
            df if erased_ids is None else anti_join_by_id(df, erased_ids, "id_client")
        )

    def only_erased(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``id_client`` is on the erasure list."""
        if (erased_ids := self._erased()) is None:
            return df.limit(0)
        return semi_join(df, erased_ids, ERASED_CLIENTS.columns)

    def _erased(self) -> DataFrame | None:
        root_layer = Layer(self.spark, self.root)
        return (
            root_layer.read(ERASED_CLIENTS)
            if root_layer.exists(ERASED_CLIENTS)
            else None
        )
