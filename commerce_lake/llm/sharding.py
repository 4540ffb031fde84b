"""Partition documents into size-bounded shards using extendible hashing.

Every row is hashed. A bucket holds the rows whose hash starts with its prefix, and the directory
lists the buckets. The directory starts as one bucket with an empty prefix, and only buckets over
the size limit are split, on the next bit. As the corpus grows, a row either stays in its shard or
moves to a child shard, and other shards are unaffected (Fagin et al., "Extendible Hashing", 1979).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from commerce_lake.llm.workspace import store
from commerce_lake.operators.keys import union_by_name

MAX_SHARD_BYTES = 32 * 2**20
HASH_BITS = 60
# Number of split levels resolved in one pass over the row sizes.
BITS_PER_PASS = 12


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return each row as a ``row`` struct with its ``n_bytes``, ``shard`` and shard ``depth``.

    A shard is named ``h`` followed by its binary prefix and holds at most ``max_bytes`` of text.
    The only exception is a single text over the limit, which gets its own shard.

    No row is dropped or modified, regardless of column names. A null text counts as zero bytes and
    a null id is hashed like any other value. Rows with the same id and text cannot be split by
    hash; if together they exceed the limit, they go to numbered overflow pages of their bucket.
    Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )
    directory = build_directory(rows.select("hash", "n_bytes"), max_bytes)
    min_depth, has_overflow = directory.agg(
        F.min("depth"), bool_or("overflows")
    ).first()

    # Equi-join on the shortest prefix length, then filter on each bucket's full prefix.
    key_bits = lit(min_depth or 0)
    slots = directory.withColumn(
        "slot", _shift_right(col("prefix"), col("depth") - key_bits)
    )
    assigned = (
        rows.withColumn("slot", _hash_prefix(key_bits))
        .join(slots, "slot")
        .filter(_hash_prefix(col("depth")) == col("prefix"))
    )
    if has_overflow:
        # Sort so duplicate rows get consecutive ids and fill their pages identically on task retry.
        assigned = assigned.sortWithinPartitions("hash")
    rows_per_page = greatest(floor(max_bytes / col("n_bytes")), lit(1))
    page = call_function("div", monotonically_increasing_id(), rows_per_page)
    bucket = concat(lit("h"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    shard = concat_ws("-", bucket, when(col("overflows"), page))
    return assigned.select(shard.alias("shard"), "depth", "n_bytes", "row")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write ``assign_shards`` output to a new path, one Parquet file per shard; read it back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def build_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Build the bucket directory (``depth, prefix, overflows``) from rows of ``hash, n_bytes``."""
    pending, buckets = store(sizes, "shard-sizes"), []
    for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
        max_depth = min_depth + BITS_PER_PASS
        nodes = store(
            _split_oversized(pending, min_depth, max_depth, max_bytes),
            "shard-directory",
        )
        buckets.append(nodes.filter("final").select("depth", "prefix", "overflows"))
        oversized = nodes.filter("NOT final")
        if oversized.isEmpty():
            break
        pending = pending.join(
            oversized, _hash_prefix(lit(max_depth)) == col("prefix"), "left_semi"
        )
    return union_by_name(buckets)


def _split_oversized(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets starting at ``min_depth`` until they are ``final`` or reach ``max_depth``."""
    aggregations = [
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("hash").alias("hash"),
        F.max("last_hash").alias("last_hash"),
    ]
    leaves = (
        sizes.withColumns({"n_rows": lit(1), "last_hash": col("hash")})
        .groupBy(_hash_prefix(lit(max_depth)))
        .agg(*aggregations)
    )
    nodes = (
        leaves.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", _hash_prefix(col("depth")).alias("prefix"))
        .agg(*aggregations)
    )
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("n_bytes").over(siblings) > max_bytes) & (
        F.min("hash").over(siblings) != F.max("last_hash").over(siblings)
    )
    is_oversized = col("n_bytes") > max_bytes
    return nodes.select(
        "depth",
        "prefix",
        ((col("depth") == min_depth) | parent_splits).alias("reached"),
        (~is_oversized | (col("hash") == col("last_hash"))).alias("final"),
        (is_oversized & (col("n_rows") > 1)).alias("overflows"),
    ).filter(col("reached") & (col("final") | (col("depth") == max_depth)))


def _shift_right(value: Column, n_bits: Column) -> Column:
    return call_function("shiftright", value, n_bits)


def _hash_prefix(depth: Column) -> Column:
    return _shift_right(col("hash"), HASH_BITS - depth)
