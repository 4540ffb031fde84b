"""Erase clients on request from silver, the marts, the serving tables and future builds.

The client IDs are recorded first and every later step is idempotent, so rerunning the job
completes an interrupted erasure. Bronze is not modified: it retains the source exports as
delivered.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from commerce_lake.concurrency import run_concurrently
from commerce_lake.functions.money import zero_if_null
from commerce_lake.jobs import layers, publish
from commerce_lake.operators.keys import union_by_name
from commerce_lake.schemas import CLIENTS, MARTS, PURCHASES, Table
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.scratch import materialize_as_table

_TABLE_ID_COLUMNS = ["layer", "table_name"]


def erase(
    lake: Lake, database: ServingDatabase, requests: DataFrame, run_time: datetime
) -> list[str]:
    """Erase every client whose ``id_client`` is in ``requests``, along with their purchases.

    Superseded loads of the serving tables are deleted only if this run wrote them. Returns the
    directories of older loads, which are no longer read but still contain erased rows until their
    owner removes them.
    """
    lake.note_erased(requests)
    run_concurrently(
        lake.spark,
        lambda: lake.silver.rewrite(CLIENTS, lake.without_erased),
        lambda: lake.silver.rewrite(PURCHASES, lake.without_erased),
    )
    layers.store_gold(lake, run_time)
    if (
        failure := publish.publish_marts(lake, database)
        .filter("status = 'failed'")
        .first()
    ):
        raise RuntimeError(
            f"{failure.collection} still holds erased rows: {failure.error}"
        )
    return [
        path
        for table in publish.SERVING_TABLES
        for path in database.store(table).drop_superseded(table)
    ]


def _read_all_tables(
    lake: Lake, database: ServingDatabase
) -> list[tuple[str, Table, DataFrame]]:
    return [
        *(("silver", table, lake.silver.read(table)) for table in (CLIENTS, PURCHASES)),
        *(("gold", table, lake.gold.read(table)) for table in MARTS),
        *(
            ("serving", table, database.read(table.name))
            for table in publish.SERVING_TABLES
        ),
    ]


def _hash_columns(columns: list[str]) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def _compute_row_hashes(lake: Lake, database: ServingDatabase) -> DataFrame:
    return union_by_name(
        df.select(
            lit(table_no).alias("table_no"),
            # Hashes of distinct 64-bit IDs never collide.
            xxhash64(*table.key).alias("key"),
            isnull(*table.key).alias("lacks_key"),
            _hash_columns(table.columns).alias("values"),
        )
        for table_no, (_, table, df) in enumerate(_read_all_tables(lake, database))
    )


def snapshot_row_hashes(lake: Lake, database: ServingDatabase) -> DataFrame:
    """Materialize each row's key and value hashes for change detection, without copying data."""
    return materialize_as_table(_compute_row_hashes(lake, database))


def build_erasure_report(
    lake: Lake, database: ServingDatabase, hashes_before: DataFrame
) -> DataFrame:
    """Return each table's before, after and changed row counts and remaining revenue and buyers."""
    hashes_after = _compute_row_hashes(lake, database).withColumnRenamed(
        "values", "values_after"
    )
    change_counts = (
        hashes_before.join(
            hashes_after.hint("merge"), ["key", "table_no", "lacks_key"], "left"
        )
        .groupBy("table_no")
        .agg(
            count("*").alias("rows_before"),
            count_if(col("values") != col("values_after")).alias("rows_changed"),
        )
    )

    def summarize_table(
        table_no: int, layer: str, table: Table, df: DataFrame
    ) -> DataFrame:
        buyers_col = table.one_of("nb_clients_uniques", "nb_clients_actifs")
        return df.agg(
            lit(table_no).alias("table_no"),
            lit(layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("rows_after"),
            layers.sum_revenue(table),
            (zero_if_null(F.sum(buyers_col)) if buyers_col else lit(None))
            .cast("bigint")
            .alias("nb_buyers"),
        )

    summaries = union_by_name(
        summarize_table(i, *entry)
        for i, entry in enumerate(_read_all_tables(lake, database))
    )
    return (
        summaries.join(change_counts, "table_no", "left")
        .fillna(0, ["rows_before", "rows_changed"])
        .select(
            *_TABLE_ID_COLUMNS,
            "rows_before",
            "rows_after",
            "rows_changed",
            "revenue",
            "nb_buyers",
        )
    )
