"""The serving database: tables with unique keys that any Spark user can read by name."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from commerce_lake.operators.keys import union_by_name, semi_join
from commerce_lake.schemas import Table
from commerce_lake.sources.files import Files
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import LoadStore
from commerce_lake.sources.scratch import new_scratch_path

BUILD_METADATA_KEY = "build"


class BuildInfo(NamedTuple):
    """Lineage of a serving table: the build name and, if known, its run time."""

    name: str
    run_time: str | None = None


class KeyCheck(NamedTuple):
    """A load's incoming row count and the number of distinct keys it would duplicate."""

    offered: int
    conflicts: int


class DuplicateKeyError(ValueError):
    """The entire load was rejected because of duplicate keys; the table is unchanged."""

    def __init__(self, table: Table, check: KeyCheck):
        super().__init__(
            f"{check.conflicts} values of {', '.join(table.key)} would repeat"
        )
        self.check = check


def require_unique(
    table: Table, df: DataFrame, existing_df: DataFrame | None = None
) -> int:
    """Return the row count; raise if a key is duplicated in ``df`` or is in ``existing_df``."""
    keys = df.select(*table.key, lit(1).alias("offered"))
    if existing_df is not None:
        keys = union_by_name(
            [keys, semi_join(existing_df.select(*table.key), df, table.key)]
        )
    key_counts = keys.groupBy(*table.key).agg(
        F.count("offered").alias("offered"), F.count("*").alias("copies")
    )
    row_count, conflicts = key_counts.agg(
        F.sum("offered"), count_if(col("copies") > 1)
    ).first()
    if conflicts:
        raise DuplicateKeyError(table, KeyCheck(row_count, conflicts))
    return row_count or 0


class ServingDatabase:
    """A catalog database whose data is stored in ``folder``.

    Each table is exposed as a view that is replaced after a load commits, so readers always see
    either the old snapshot or the new one.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        if not name.isidentifier():
            raise ValueError(f"{name!r} is no valid database name")
        self.spark = spark
        self.name = name
        self.folder = Files(spark).qualified(folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{location}}",
            location=f"{self.folder}/_catalog",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ServingDatabase":
        """Create an empty database in the shared scratch folder."""
        folder = new_scratch_path(spark, "serving")
        return cls(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder)

    def replace(
        self, table: Table, df: DataFrame, build: BuildInfo | None = None
    ) -> int:
        """Overwrite the table with ``df``, even if it is empty, and return the row count."""
        row_count = require_unique(table, df)
        with self.store(table).load() as load:
            load.replace(table, df)
            load.note(BUILD_METADATA_KEY, json.dumps(build))
        self.attach([table])
        return row_count

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows with new keys and return their count."""
        store = self.store(table)
        row_count = require_unique(table, df, store.read(table))
        with store.load() as load:
            load.append(table, df)
        self.attach([table])
        return row_count

    def upsert(
        self, table: Table, df: DataFrame, build: BuildInfo | None = None
    ) -> int:
        """Upsert rows by key and return their count. Record the ``build`` they complete, if any."""
        row_count = require_unique(table, df)
        store = self.store(table)
        with store.load() as load:
            if row_count or store.last_written(table) is None:
                load.upsert(table, df)
            if build:
                load.note(BUILD_METADATA_KEY, json.dumps(build))
        self.attach([table])
        return row_count

    def build_of(self, table: Table) -> BuildInfo | None:
        """Return the table's build metadata, if any was recorded."""
        metadata = json.loads(self.store(table).note(BUILD_METADATA_KEY) or "null")
        return metadata and BuildInfo(*metadata)

    def attach(self, tables: Iterable[Table]) -> None:
        """Register views for written tables. Call at startup if the catalog is not persistent."""
        for table in tables:
            store = self.store(table)
            if store.last_written(table) is not None:
                view_sql = store.view_definition(table)
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.name}.{table.name} AS {view_sql}"
                )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.`{name}`")

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def count(self, name: str) -> int:
        """Return the table's row count, or 0 if it does not exist."""
        return self.read(name).count() if name in self.table_names() else 0

    def table_counts(self) -> DataFrame:
        """Return the row count of every table registered in this database."""
        count_dfs = [
            self.read(name).agg(
                lit(name).alias("collection"), F.count("*").alias("nb_documents")
            )
            for name in self.table_names()
        ]
        if not count_dfs:
            return literal_table(
                self.spark, [], "collection string, nb_documents bigint"
            )
        return union_by_name(count_dfs)

    def store(self, table: Table) -> LoadStore:
        """Return the table's load store. Call ``attach`` after writing to it directly."""
        return LoadStore(self.spark, f"{self.folder}/{table.name}")
