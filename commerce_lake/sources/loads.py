"""Parquet tables updated by transactional loads, for the incremental, streaming and serving jobs.

Each load writes to its own folder, ``load-<number>/<table>.<mode>``, and commits by renaming that
folder into place. A load is therefore atomic across tables, scales with the change rather than the
table size, and never modifies a file that a reader may have open. Like Spark's streaming
checkpoints, this requires a single writer and a file system with atomic folder renames.

A table with a ``partitioning`` is written with ``partitionBy``. Readers can then prune to the
partitions a load affects, and a partition with too many folders is compacted on its own.
"""

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from commerce_lake.operators.id_sets import anti_join_by_id
from commerce_lake.operators.keys import keep_last, union_by_name, anti_join
from commerce_lake.schemas import Table
from commerce_lake.sources.files import Files
from commerce_lake.sources.scratch import new_scratch_path

# Write modes, in the order they apply within a load. A rewrite overwrites only its own partitions.
APPEND, UPSERT, REWRITE, REPLACE = MODES = ("append", "upsert", "rewrite", "replace")
PART, NO_VALUE = "part", "none"

MAX_FOLDERS = 32

Partitions = Collection[str] | None

# Load folders written by this run. Nothing outside them is ever deleted.
_OWN_LOADS: set[str] = set()


class _Write(NamedTuple):
    """A folder of data files. If ``part`` is None, it may contain rows from any partition."""

    load_no: int
    mode: str
    part: str | None
    path: str


def partition_name(table: Table) -> Column:
    """Return an expression for each row's partition value in a partitioned table."""
    return coalesce(expr(table.partitioning.expression).cast("string"), lit(NO_VALUE))


def distinct_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the sorted, distinct partition values in ``df``."""
    return sorted(
        value for (value,) in df.select(partition_name(table)).distinct().collect()
    )


def _list_writes(files: Files, folder: str, load_no: int, name: str) -> list[_Write]:
    path = f"{folder}/{name}"
    mode = name.rpartition(".")[2]
    entries = files.names(path)
    if partitions := [x.partition("=")[2] for x in entries if x.startswith(f"{PART}=")]:
        return [
            _Write(load_no, mode, value, f"{path}/{PART}={value}")
            for value in partitions
        ]
    has_effect = mode == REPLACE or any(x.endswith(".parquet") for x in entries)
    return [_Write(load_no, mode, None, path)] if has_effect else []


def _active_writes(writes: list[_Write], partitions: Partitions = None) -> list[_Write]:
    """Return the writes for these partitions not superseded by a later replace or rewrite."""

    def sort_key(write: _Write) -> tuple[int, int]:
        return write.load_no, MODES.index(write.mode)

    writes = sorted(writes, key=sort_key)
    last_replace = max(
        (sort_key(write) for write in writes if write.mode == REPLACE), default=()
    )
    last_rewrites = {
        write.part: sort_key(write) for write in writes if write.mode == REWRITE
    }
    return [
        write
        for write in writes
        if sort_key(write) >= max(last_replace, last_rewrites.get(write.part, ()))
        and (partitions is None or write.part is None or write.part in partitions)
    ]


def _scan(spark: SparkSession, schema: str, writes: list[_Write]) -> DataFrame:
    df = spark.read.schema(schema).parquet(*(write.path for write in writes))
    return df if writes else df.limit(0)


def _split_by_kind(writes: list[_Write]) -> tuple[list[_Write], list[_Write]]:
    """Split writes into base data and upserts."""
    return [w for w in writes if w.mode != UPSERT], [
        w for w in writes if w.mode == UPSERT
    ]


def _current_rows(spark: SparkSession, table: Table, writes: list[_Write]) -> DataFrame:
    base_writes, upserts = _split_by_kind(writes)
    base_df = _scan(spark, table.ddl, base_writes)
    if not upserts:
        return base_df
    changes_df = _scan(
        spark, f"{table.ddl}, _load_no bigint, _deleted boolean", upserts
    )
    is_single_load = upserts[0].load_no == upserts[-1].load_no
    latest_df = (
        changes_df if is_single_load else keep_last(changes_df, table.key, ["_load_no"])
    )
    active_df = latest_df.filter(~col("_deleted")).select(table.columns)
    if len(table.key) == 1:
        return anti_join_by_id(base_df, changes_df, *table.key).unionByName(active_df)
    return anti_join(base_df, changes_df, table.key).unionByName(active_df)


def _build_scan_sql(columns: str, writes: list[_Write]) -> str:
    partitions_by_folder = defaultdict(list)
    for write in writes:
        partitions_by_folder[write.path.removesuffix(f"/{PART}={write.part}")].append(
            write.part
        )
    scans = (
        f"SELECT {columns} FROM parquet.`{folder}`"
        + (
            f" WHERE string({PART}) IN ({', '.join(map(repr, values))})"
            if values[0]
            else ""
        )
        for folder, values in partitions_by_folder.items()
    )
    return f"({' UNION ALL '.join(scans)})"


class LoadStore:
    """The tables under one root folder, as of the last committed load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = Files(spark)
        self.root = self._files.qualified(root)
        self._listings: dict[int, list[str]] = {}
        self._known: dict[tuple[int, str], list[_Write]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LoadStore":
        """Create an empty store in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def _folder(self, load_no: int) -> str:
        return f"{self.root}/load-{load_no:010d}"

    def load_numbers(self) -> list[int]:
        """Return committed load numbers in order. Loads are immutable, so listings are cached."""
        cached = self._listings
        if cached:
            found = takewhile(
                lambda n: self._files.exists(self._folder(n)), count(max(cached) + 1)
            )
        else:
            names = self._files.names(self.root)
            found = [
                int(name.removeprefix("load-"))
                for name in names
                if name.startswith("load-")
            ]
        self._listings = cached | {n: self._files.names(self._folder(n)) for n in found}
        return list(self._listings)

    def _writes(self, table: Table) -> list[_Write]:
        names = [f"{table.name}.{mode}" for mode in MODES]
        cache_keys = [
            (n, x) for n in self.load_numbers() for x in names if x in self._listings[n]
        ]
        for n, name in cache_keys:
            if (n, name) not in self._known:
                self._known[n, name] = _list_writes(
                    self._files, self._folder(n), n, name
                )
        return [write for key in cache_keys for write in self._known[key]]

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later loads."""
        return _current_rows(
            self.spark, table, _active_writes(self._writes(table), partitions)
        )

    def file_sizes(self, table: Table) -> dict[str | None, list[int]]:
        """Return the sizes of the active data files in each partition."""
        sizes = defaultdict(list)
        for write in _active_writes(self._writes(table)):
            sizes[write.part] += [
                size for _, size in self._files.data_files(write.path)
            ]
        return sizes

    def rewritten_parts(self, table: Table) -> set[str]:
        """Return the partitions whose most recent write was a rewrite."""
        last_modes = {
            write.part: write.mode for write in _active_writes(self._writes(table))
        }
        return {partition for partition, mode in last_modes.items() if mode == REWRITE}

    def note(self, name: str) -> str | None:
        """Return the latest metadata value committed under ``name``, if any."""
        loads = [n for n in self.load_numbers() if f"_{name}" in self._listings[n]]
        return (
            self._files.read_text(f"{self._folder(loads[-1])}/_{name}")
            if loads
            else None
        )

    def drop_superseded(self, table: Table, up_to_load: float = math.inf) -> list[str]:
        """Delete the table's superseded folders written by this run, through ``up_to_load``.

        Folders from earlier runs are never deleted here. Return the superseded paths that still
        contain data, so the store's owner can clean them up.
        """
        writes, retained_paths = self._writes(table), []
        for write in sorted(
            set(writes) - set(_active_writes(writes)), key=lambda write: write.path
        ):
            if (
                self._folder(write.load_no) in _OWN_LOADS
                and write.load_no <= up_to_load
            ):
                self._files.remove_own(write.path)
            elif self._files.holds_data(write.path):
                retained_paths.append(write.path)
        return retained_paths

    def last_written(self, table: Table) -> int | None:
        """Return the number of the last load that wrote to the table, if any."""
        return max((write.load_no for write in self._writes(table)), default=None)

    def changes_after(self, table: Table, load_no: int | None) -> DataFrame:
        """Return rows appended, upserted or deleted after ``load_no``; all rows if it is None."""
        if load_no is None:
            return self.read(table)
        new_writes = [write for write in self._writes(table) if write.load_no > load_no]
        return _scan(
            self.spark, table.ddl, [w for w in new_writes if w.mode in (APPEND, UPSERT)]
        )

    def stream_appends(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the rows that committed loads append to the table."""
        append_glob = f"{self.root}/load-*/{table.name}.{APPEND}"
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(append_glob, recursiveFileLookup=True)

    def view_definition(self, table: Table) -> str:
        """Return catalog view SQL equivalent to ``read``. The table must have been written."""
        base_writes, upserts = _split_by_kind(_active_writes(self._writes(table)))
        columns = ", ".join(table.columns)
        base_sql = _build_scan_sql(columns, base_writes)
        changes_sql = _build_scan_sql(f"{columns}, _load_no, _deleted", upserts)
        if not upserts:
            return f"SELECT {columns} FROM {base_sql}"
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _load_no DESC)"
        active_sql = (
            f"SELECT {columns} FROM (SELECT *, {rank_sql} AS _age FROM {changes_sql}) "
            "WHERE _age = 1 AND NOT _deleted"
        )
        if not base_writes:
            return active_sql
        join_on = " AND ".join(f"kept.{key} <=> changed.{key}" for key in table.key)
        return (
            f"SELECT {columns} FROM {base_sql} kept ANTI JOIN {changes_sql} changed ON {join_on} "
            f"UNION ALL {active_sql}"
        )

    @contextmanager
    def load(self, load_no: int | None = None) -> Iterator["Load"]:
        """Start the next load and commit it if the block exits without an exception."""
        if load_no is None:
            load_no = max(self.load_numbers(), default=-1) + 1
        staging_path = f"{self.root}/_pending/{uuid.uuid4().hex}"
        self._files.make_folder(staging_path)
        yield Load(self, load_no, staging_path)
        self._files.rename(staging_path, self._folder(load_no))
        _OWN_LOADS.add(self._folder(load_no))


class Load:
    """An uncommitted load. It can write to each table once per write mode.

    ``append``, ``replace`` and ``upsert`` return the rows they wrote. These DataFrames, and those
    from ``read``, are valid only until the load ends.
    """

    def __init__(self, store: LoadStore, load_no: int, folder: str):
        self.spark = store.spark
        self.load_no = load_no
        self._store = store
        self._folder = folder
        self._files = Files(store.spark)
        self._written: dict[str, list[_Write]] = defaultdict(list)

    def before(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table as of the start of this load."""
        return self._store.read(table, partitions)

    def near(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``before``, but pruned to the partitions present in ``df``."""
        return self.before(
            table,
            distinct_partitions(table, df) if len(self.parts(table)) > 1 else None,
        )

    def is_first_for(self, table: Table) -> bool:
        """Return True if no earlier load has written to the table."""
        return self._store.last_written(table) is None

    def parts(self, table: Table) -> set[str]:
        """Return the table's partitions as of the start of this load."""
        return {write.part for write in _active_writes(self._store._writes(table))} - {
            None
        }

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table, including this load's uncommitted writes."""
        return _current_rows(
            self.spark, table, _active_writes(self._writes(table), partitions)
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows; their keys must never have existed in the table."""
        written_df = self._write(table, APPEND, table.conform(df))
        self._consolidate(table)
        return written_df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return self._write(table, REPLACE, table.conform(df))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        delete_if: Column | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Insert, update or delete by key; ``df`` must not contain duplicate keys.

        Pass ``gather=False`` to skip the rebalance if rows are already clustered by partition.
        """
        meta = {
            "_load_no": lit(self.load_no).cast("bigint"),
            "_deleted": lit(False) if delete_if is None else delete_if,
        }
        written_df = self._write(
            table, UPSERT, table.conform(df.withColumns(meta), *meta), gather
        )
        self._consolidate(table)
        return written_df

    def restate(self, table: Table, df: DataFrame, instead_of: DataFrame) -> None:
        """Upsert ``df`` and delete the keys in ``instead_of`` that are missing from ``df``."""
        dfs = [df.withColumn("_stays", lit(True)), instead_of.select(*table.key)]
        self.upsert(
            table,
            keep_last(union_by_name(dfs), table.key, ["_stays"]),
            isnull("_stays"),
        )

    def rewrite(self, table: Table, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, writing one file per task and partition."""
        for partition in partitions:
            self._files.make_folder(
                f"{self._folder}/{table.name}.{REWRITE}/{PART}={partition}"
            )
        self._write(table, REWRITE, table.conform(df), gather=False)

    def note(self, name: str, text: str) -> None:
        """Write a small metadata value that is committed atomically with the load."""
        self._files.write_text(f"{self._folder}/_{name}", text)

    def _consolidate(self, table: Table) -> None:
        """Compact the table or partitions that have too many folders to merge on read."""
        writes = _active_writes(self._writes(table))
        fragmented = [
            p for p, n in Counter(w.part for w in writes).items() if n > MAX_FOLDERS
        ]
        if fragmented and any(
            write.part is None and write.mode != REPLACE for write in writes
        ):
            self.replace(table, self.read(table))
        elif fragmented:
            self.rewrite(
                table, fragmented, self.read(table, fragmented).hint("rebalance")
            )

    def _writes(self, table: Table) -> list[_Write]:
        return self._store._writes(table) + self._written[table.name]

    def _write(
        self, table: Table, mode: str, df: DataFrame, gather: bool = True
    ) -> DataFrame:
        name = f"{table.name}.{mode}"
        spec = table.partitioning
        # An upsert can move a row to another partition unless the partition column is in the key.
        partition_cols = (
            [PART] if spec and (mode != UPSERT or spec.column in table.key) else []
        )
        output_df = df.withColumns(
            {column: partition_name(table) for column in partition_cols}
        )
        if order := table.sorted_by and [*partition_cols, *table.sorted_by]:
            output_df = output_df.repartitionByRange(
                *order, *table.key
            ).sortWithinPartitions(*order)
        elif partition_cols and gather:
            output_df = output_df.hint("rebalance", PART)
        output_df.write.parquet(f"{self._folder}/{name}", "append", partition_cols)

        writes = _list_writes(self._files, self._folder, self.load_no, name)
        # An empty write creates no partitions, but a new or overwritten table still needs a file.
        if not writes and not self._writes(table):
            return self.replace(table, df.limit(0))
        if partition_cols and mode == REPLACE and writes[0].part is None:
            df.limit(0).write.parquet(writes[0].path, "append")
        self._written[table.name] += writes
        return _scan(self.spark, table.ddl, writes)
