"""Exact level-wise mining of frequent itemsets up to a maximum size.

FP-growth has no size limit, so a few large, heavily overlapping groups would make it enumerate
every subset of their shared items. Here an itemset is counted only if both its parents are frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from commerce_lake.operators.cooccurrence import pair_counts
from commerce_lake.operators.keys import lookup, union_by_name
from commerce_lake.operators.skew import salted_lookup
from commerce_lake.sources.scratch import materialize, materialize_as_table


def frequent_sets(members: DataFrame, min_groups: int, max_size: int) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that occur in at least ``min_groups`` groups.

    ``members`` is a materialised table of distinct ``group`` and ``item`` rows. Each result row has
    the itemset's ``nb_groups`` and its sorted ``items``, each a struct with its own ``nb_groups``.
    """
    dictionary = materialize_as_table(
        members.groupBy("item")
        .agg(count("*").alias("nb_groups"))
        .filter(col("nb_groups") >= min_groups)
        .withColumn("code", monotonically_increasing_id())
    )
    frequent = salted_lookup(members, dictionary, ["item"], "inner", spread_by="group")
    encoded = materialize(frequent.select("group", col("code").alias("item")))
    pairs = pair_counts(encoded, dictionary.count(), min_groups).select(
        array("low").alias("stem"), col("high").alias("item"), "nb_groups"
    )
    levels = (
        [pairs]
        if max_size == 2
        else _grow_itemsets(encoded, materialize(pairs), min_groups, max_size)
    )

    entries = dictionary.select("code", struct("item", "nb_groups").alias("entry"))
    codes = union_by_name(levels).withColumn(
        "code", explode(array_append("stem", col("item")))
    )
    return (
        lookup(codes, entries, ["code"], "inner")
        .groupBy("stem", "item", "nb_groups")
        .agg(sort_array(collect_list("entry")).alias("items"))
        .select("items", "nb_groups")
    )


def _grow_itemsets(
    encoded: DataFrame, pairs: DataFrame, min_groups: int, max_size: int
) -> list[DataFrame]:
    """Return the frequent itemsets of each size, as a prefix (``stem``) and a last ``item``.

    An occurrence is a prefix found in a group, with the group's later items as its ``tail``. A tail
    has only frequent items, so a threshold relative to the number of groups bounds its length.
    """
    groups = encoded.groupBy("group").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    occurrences = _extend_prefixes(
        groups.select(array().cast("array<bigint>").alias("stem"), "tail")
    )
    levels = [pairs]
    while len(levels) + 1 < max_size and not levels[-1].isEmpty():
        extensions = (
            levels[-1].groupBy("stem").agg(collect_list("item").alias("endings"))
        )
        extensions = materialize_as_table(extensions)
        candidates = lookup(
            occurrences.filter(size("tail") > 1), extensions, ["stem"], "inner"
        )
        occurrences = materialize(
            _extend_prefixes(
                candidates.select(
                    "stem", array_intersect("tail", "endings").alias("tail")
                )
            )
        )
        counts = (
            occurrences.select("stem", explode("tail").alias("item"))
            .groupBy("stem", "item")
            .agg(count("*").alias("nb_groups"))
        )
        levels.append(materialize(counts.filter(col("nb_groups") >= min_groups)))
    return levels


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last; later items form the new tail."""
    tail, position = col("tail"), col("place")
    return (
        occurrences.select("stem", tail, posexplode(tail).alias("place", "item"))
        .filter(position + 1 < size(tail))
        .select(
            array_append("stem", col("item")).alias("stem"),
            F.slice(tail, position + 2, size(tail)).alias("tail"),
        )
    )
