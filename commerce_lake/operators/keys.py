"""Deduplication, lookups and checks by key. Null is treated as a regular key value throughout."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, lit, struct, when

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based ``position``.

    For limits up to 1,000, Spark applies the group limit both before and after the shuffle, so a
    hot key shuffles at most ``limit`` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("position", position).filter(col("position") <= limit)
    return ranked.withColumn("position", col("position").cast("bigint"))


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row. ``dropDuplicates`` would keep an arbitrary one."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row."""
    return keep_first(df, keys, [desc(column) for column in order])


def lookup(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with ``other`` on identically named keys, using null-safe equality.

    No join hint is set, so Spark broadcasts ``other`` only if it is small enough. Otherwise adaptive
    execution can split a skewed partition, provided both sides come directly from a shuffle. A
    null-safe condition shuffles on its own expressions, so this holds even next to an aggregation
    on the same key. If a hot key is expected, see ``skew.salted_lookup``.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup(df, other.select(*keys), keys, "left_anti")


def flag_key_exists(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(df, existing_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def prune_to_load_keys(
    stored_df: DataFrame, load_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys present in a load.

    An outer or anti join of the load with the table would shuffle the whole table, because only
    the right side can be broadcast. Here Spark broadcasts a small load's keys and only scans.
    """
    return semi_join(stored_df, load_df.select(*keys).distinct(), keys)


def prune_to_load_dates(
    stored_df: DataFrame, load_df: DataFrame, date_col: str
) -> DataFrame:
    """Filter a table to a load's dates. There are few enough to collect, which prunes the scan."""
    dates = [value for (value,) in load_df.select(date_col).distinct().collect()]
    return stored_df.filter(col(date_col).isin(dates))


def filter_new_rows(
    load_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a load whose key is not yet in a large stored table."""
    existing_keys = prune_to_load_keys(stored_df.select(*keys), load_df, keys)
    return anti_join(load_df, existing_keys.distinct(), keys)


def detect_changes(
    df: DataFrame, previous_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add each key's ``old`` values and the ``changed`` field names; both are null for new keys."""
    old = col("old")
    changed_fields = [
        when(~col(field).eqNullSafe(old[field]), field) for field in fields
    ]
    joined = lookup(df, previous_df.select(*keys, struct(*fields).alias("old")), keys)
    return joined.withColumn(
        "changed", when(old.isNotNull(), array_compact(array(*changed_fields)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
