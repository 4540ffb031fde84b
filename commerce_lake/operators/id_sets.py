"""Sets of integer ids, stored as bitmaps with 64 ids per row.

Every load must be checked against all historical ids. Ids are mostly consecutive, so storing them
as a ``word`` index and its ``bits`` leaves up to 64 times fewer rows to scan. A small enough
bitmap is broadcast, so a large table can be checked against it without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lit,
    nvl,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from commerce_lake.operators.keys import (
    Order,
    keep_first,
    lookup,
    prune_to_load_keys,
    anti_join,
)
from commerce_lake.operators.skew import fits_broadcast
from commerce_lake.sources.scratch import materialize

ID_SET_FIELDS = {"word": "bigint", "bits": "bigint"}
MAX_BROADCAST_WORDS = 2**20
# Null sentinel above any real word index. A single numeric join key uses the least memory.
_NULL_WORD = 2**57


def _word(key: str) -> Column:
    return shiftright(key, 6)


def _bit_mask(key: str) -> Column:
    """Return the id's bit mask within its word. A null id maps to bit 0 of the null word."""
    bit_index = coalesce(col(key).bitwiseAND(63), lit(0))
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))


def build_id_set(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of a column's values. Concatenating bitmaps gives the union of their ids."""
    return df.groupBy(_word(key).alias("word")).agg(
        bit_or(_bit_mask(key)).alias("bits")
    )


def anti_join_id_set(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id is not in the set."""
    indexed = df.withColumn("word", _word(key))
    bitmap = (
        prune_to_load_keys(ids, indexed, ["word"])
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    is_absent = isnull("bits") | (col("bits").bitwiseAND(_bit_mask(key)) == 0)
    return lookup(indexed, bitmap, ["word"]).filter(is_absent).drop(*ID_SET_FIELDS)


def _join_bitmap_words(
    df: DataFrame, bitmap: DataFrame, word: Column, key: str, how: str
) -> DataFrame:
    """Broadcast join with a bitmap of at most ``MAX_BROADCAST_WORDS`` rows, one per word."""
    broadcast_bitmap = broadcast(
        bitmap.withColumnsRenamed({"word": "_word", "bits": "_bits"})
    )
    is_member = (word == col("_word")) & (col("_bits").bitwiseAND(_bit_mask(key)) != 0)
    return df.join(broadcast_bitmap, is_member, how).drop("_word", "_bits")


def approx_semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join without shuffling ``df``, allowing a few false positives. Key types must match."""
    slot = pmod(xxhash64(*keys), lit(64 * MAX_BROADCAST_WORDS)).alias("_slot")
    bitmap = build_id_set(other.select(slot), "_slot")
    hashed = df.select("*", slot)
    return _join_bitmap_words(
        hashed, bitmap, _word("_slot"), "_slot", "left_semi"
    ).drop("_slot")


def _has_many_ids(df: DataFrame, key: str) -> bool:
    return dict(df.dtypes)[key] == "bigint" and not fits_broadcast(df)


def build_id_bitmap(df: DataFrame, key: str, probe_df: DataFrame) -> DataFrame | None:
    """Eagerly build a bitmap of the ids in ``df``, for a ``join_id_bitmap`` with ``probe_df``.

    Return None if either side is small, or if the ids are too many or too sparse to broadcast.
    """
    if not (_has_many_ids(df.select(key), key) and _has_many_ids(probe_df, key)):
        return None
    bitmap = materialize(
        build_id_set(df, key).withColumn("word", nvl("word", lit(_NULL_WORD)))
    )
    return bitmap if bitmap.count() <= MAX_BROADCAST_WORDS else None


def join_id_bitmap(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Join null-safely with a bitmap from ``build_id_bitmap``, without shuffling ``df``."""
    return _join_bitmap_words(df, ids, nvl(_word(key), lit(_NULL_WORD)), key, how)


def semi_join_by_id(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Like ``prune_to_load_keys``, but avoid shuffling ``df`` if an id bitmap can be broadcast."""
    if (ids := build_id_bitmap(other, key, df)) is None:
        return prune_to_load_keys(df, other, [key])
    return join_id_bitmap(df, ids, key, "left_semi")


def anti_join_by_id(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Like ``anti_join``, but avoid shuffling ``df`` if an id bitmap can be broadcast."""
    if (ids := build_id_bitmap(other, key, df)) is None:
        return anti_join(df, other, [key])
    return join_id_bitmap(df, ids, key, "left_anti")


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id may be duplicated and rows whose id is known to be unique.

    An id that occurs twice is set in its word's ``bit_or`` but not in its ``bit_xor``. If such ids
    account for the word's row count, its other ids are unique; otherwise all are candidates. Words
    are hashed into a bitmap of bounded size, so a larger table only adds false positives.
    """
    if not _has_many_ids(df, key):
        return df, df.limit(0)

    def hash_word(word: Column) -> Column:
        return pmod(xxhash64(word), lit(MAX_BROADCAST_WORDS))

    seen_bits = bit_or(_bit_mask(key))
    duplicate_bits = seen_bits.bitwiseXOR(bit_xor(_bit_mask(key)))
    count_matches = count("*") == bit_count(seen_bits) + bit_count(duplicate_bits)
    candidate_bitmap = materialize(
        df.groupBy(_word(key).alias("word"))
        .agg(when(count_matches, duplicate_bits).otherwise(seen_bits).alias("bits"))
        .filter(col("bits") != 0)
        .groupBy(hash_word(col("word")).alias("word"))
        .agg(bit_or("bits").alias("bits"))
    )
    return (
        _join_bitmap_words(
            df, candidate_bitmap, hash_word(_word(key)), key, "left_semi"
        ),
        _join_bitmap_words(
            df, candidate_bitmap, hash_word(_word(key)), key, "left_anti"
        ),
    )


def keep_first_by_id(df: DataFrame, key: str, order: Order) -> DataFrame:
    """Apply ``keep_first`` to stored rows with few duplicate ids, shuffling only the candidates."""
    candidates, unique_df = split_duplicate_candidates(df, key)
    return unique_df.unionByName(keep_first(candidates, [key], order))
