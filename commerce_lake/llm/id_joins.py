"""Join a corpus to a table covering a subset of its documents, without shuffling the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from commerce_lake.llm.workspace import store
from commerce_lake.operators.id_sets import build_id_set
from commerce_lake.operators.skew import fits_broadcast

BITS_PER_ID, MAX_BITS = 32, 2**27


def join_on_doc_id(docs: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Compute ``docs.join(table, "doc_id", how)`` for an inner, left, semi or anti join.

    If the table is too large to broadcast, its ids are hashed into a bitmap (a single-hash Bloom
    filter) of at most 16 MiB. Documents whose bit is not set cannot match and bypass the join.
    Falls back to a regular join if there are enough ids to saturate the bitmap.
    """
    table = store(table, "some-documents")
    if fits_broadcast(table) or (n_ids := table.count()) > MAX_BITS // 2:
        return docs.join(table, "doc_id", how)
    may_match = _in_bitmap(table, n_words=min(BITS_PER_ID * n_ids, MAX_BITS) // 64 + 1)
    joined = docs.filter(may_match).join(table, "doc_id", how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(docs.filter(~may_match), allowMissingColumns=True)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, preserving the columns and their order."""
    nested_docs = docs.select("doc_id", struct("*").alias("row"))
    return join_on_doc_id(nested_docs, ids.select("doc_id"), "left_anti").select(
        "row.*"
    )


def _in_bitmap(ids: DataFrame, n_words: int) -> Column:
    bit_index = pmod(xxhash64(col("doc_id").cast("bigint")), lit(64 * n_words))
    empty_bitmap = ids.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    bitmap = (
        empty_bitmap.union(build_id_set(ids.select(bit_index.alias("bit")), "bit"))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return (
        getbit(
            get(bitmap.scalar(), shiftright(bit_index, 6).cast("int")), bit_index % 64
        )
        == 1
    )
