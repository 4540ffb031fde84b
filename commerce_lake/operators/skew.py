"""Salted joins for large tables, where a single key may account for a large fraction of the rows.

Adaptive query execution detects skew by compressed size, and narrow rows with the same key compress
so well that it can miss them. Joins over all purchases therefore salt their hot keys explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from commerce_lake.operators.keys import lookup

# The hot key threshold and the target salt bucket size, as fractions of an average partition.
HOT_SHARE, SALT_SHARE = 1 / 2, 1 / 8
# Approximate sample size for hot key detection. A missed key affects performance, not correctness.
PROBE_BYTES, MIN_PROBE_SHARE = 4 * 2**20, 0.001


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def hot_key_salt_counts(keys_df: DataFrame) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is hot.

    The hot key threshold depends on the shuffle partition count, which also caps the hot key count.
    """
    num_partitions = shuffle_partitions(keys_df)
    fraction = min(
        max(PROBE_BYTES / (_estimated_bytes(keys_df) + 1), MIN_PROBE_SHARE), 1.0
    )
    key_hash = xxhash64(*keys_df.columns)
    sample_counts = (
        keys_df.sample(fraction, seed=0)
        .select(key_hash.alias("hash"))
        .rollup("hash")
        .count()
    )
    top_keys = sample_counts.filter("count > 1").orderBy(desc("count"), "hash")
    counts = dict(top_keys.limit(math.ceil(num_partitions / HOT_SHARE) + 1).collect())
    rows_per_partition = counts.pop(None, 0) / num_partitions

    hashes_by_salt_count = defaultdict(list)
    for key, count in counts.items():
        if count > HOT_SHARE * rows_per_partition:
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(count / (SALT_SHARE * rows_per_partition)))
            ].append(key)
    salt_counts = [
        when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*salt_counts, lit(1)) if salt_counts else None


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Column | str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup``, salting hot keys with a hash of ``spread_by`` to balance the partitions.

    Only the lookup rows for hot keys are replicated, and salting is skipped if either side is small.
    Detecting hot keys takes an extra scan of ``df``, or of ``drawn_from`` if given: a DataFrame that
    is cheaper to scan and has a similar key distribution.
    """
    keys_df = (df if drawn_from is None else drawn_from).select(*keys)
    can_broadcast = fits_broadcast(lookup_df) or fits_broadcast(keys_df)
    if can_broadcast or (salt_count := hot_key_salt_counts(keys_df)) is None:
        return lookup(df, lookup_df, keys, how)

    salted = df.withColumn("_salt", pmod(F.hash(spread_by), salt_count))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")
