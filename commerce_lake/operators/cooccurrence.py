"""Exact co-occurrence counts for item pairs, for groups of any size.

Given the binary group-by-item matrix X, the counts are ``X.T @ X``. Pairs from small groups are
aggregated map-side, before they are shuffled. The rows of X for large groups are split into blocks
of bounded size and multiplied in parallel. The largest groups generate no candidate pairs: a pair
that occurs in k groups must also occur outside any k - 1 of them, so those groups only increment
the counts of pairs found elsewhere.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from commerce_lake.functions.money import zero_if_null
from commerce_lake.operators.keys import lookup, union_by_name, semi_join, anti_join
from commerce_lake.operators.ordered import MAX_TOP_K, first_rows
from commerce_lake.sources.scratch import materialize_as_table

SHORT_GROUP = 32
BLOCK_ITEMS = 1_024
BLOCK_GROUPS = 4_096


def pair_counts(members: DataFrame, nb_items: int, min_groups: int = 1) -> DataFrame:
    """Return ``low``, ``high`` and ``nb_groups`` for item pairs in at least ``min_groups`` groups.

    ``members`` has distinct rows of ``group`` and an integer ``item``. It is read several times.
    """
    nb_bands = max(math.ceil(nb_items / BLOCK_ITEMS), 1)
    # Block multiplication replicates rows once per band, so use it only where that is cheaper.
    is_large = col("count") > max(SHORT_GROUP, 2 * nb_bands)
    large_groups = materialize_as_table(
        members.groupBy("group").count().filter(is_large)
    )
    nb_large = large_groups.count()
    nb_largest = min(min_groups - 1, nb_large, MAX_TOP_K)
    largest_groups = first_rows(large_groups, [desc("count"), "group"], nb_largest)

    partial_counts = [
        _count_small_group_pairs(anti_join(members, large_groups, ["group"]))
    ]
    if nb_shards := math.ceil((nb_large - nb_largest) / BLOCK_GROUPS):
        block_groups = anti_join(large_groups, largest_groups, ["group"])
        partial_counts.append(
            _count_pairs_by_block(
                semi_join(members, block_groups, ["group"]), nb_bands, nb_shards
            )
        )
    pairs = (
        union_by_name(partial_counts)
        .groupBy("low", "high")
        .agg(F.sum("nb_groups").alias("nb_groups"))
    )
    if nb_largest:
        pairs = _plus_groups(pairs, lookup(members, largest_groups, ["group"], "inner"))
    return pairs.filter(col("nb_groups") >= min_groups)


def _plus_groups(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add co-occurrences from a few extra groups, identified by ``position``, to existing pairs."""
    groups_by_item = members.groupBy("item").agg(collect_list("position"))
    for side in ("low", "high"):
        pairs = lookup(pairs, groups_by_item.toDF(side, f"with_{side}"), [side])
    nb_shared = array_size(array_intersect("with_low", "with_high"))
    return pairs.select(
        "low", "high", (col("nb_groups") + zero_if_null(nb_shared)).alias("nb_groups")
    )


def _count_small_group_pairs(members: DataFrame) -> DataFrame:
    items = members.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )
    higher_items = F.slice("items", col("place") + 2, size("items"))
    return items.select("items", posexplode("items").alias("place", "low")).select(
        "low",
        explode(higher_items).alias("high"),
        lit(1).cast("bigint").alias("nb_groups"),
    )


def _count_pairs_by_block(
    members: DataFrame, nb_bands: int, nb_shards: int
) -> DataFrame:
    def multiply_block(block: pa.Table) -> pa.Table:
        item = block["item"].to_numpy()
        band = block["band"].to_numpy()
        row_idx = block["group"].combine_chunks().dictionary_encode().indices.to_numpy()

        def build_matrix(band_col: str) -> tuple[np.ndarray, np.ndarray]:
            in_band = band == block[band_col][0].as_py()
            items, col_idx = np.unique(item[in_band], return_inverse=True)
            matrix = np.zeros((row_idx.max() + 1, len(items)), dtype=np.float32)
            matrix[row_idx[in_band], col_idx] = 1
            return items, matrix

        (left_items, left), (right_items, right) = build_matrix(
            "left_band"
        ), build_matrix("right_band")
        product = left.T @ right
        if block["left_band"][0] == block["right_band"][0]:
            product = np.triu(product, 1)
        i, j = np.nonzero(product)
        low, high = np.sort([left_items[i], right_items[j]], axis=0)
        return pa.table(
            {"low": low, "high": high, "nb_groups": product[i, j].astype(np.int64)}
        )

    return (
        members.withColumn("band", pmod(xxhash64("item"), lit(nb_bands)))
        .withColumn("other_band", explode(sequence(lit(0), lit(nb_bands - 1))))
        .select(
            col("group").cast("string"),
            "item",
            "band",
            pmod(xxhash64("group"), lit(nb_shards)).alias("shard"),
            least("band", "other_band").alias("left_band"),
            greatest("band", "other_band").alias("right_band"),
        )
        .groupBy("shard", "left_band", "right_band")
        .applyInArrow(multiply_block, "low bigint, high bigint, nb_groups bigint")
    )
