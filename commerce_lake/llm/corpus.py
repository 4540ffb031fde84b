"""Shared corpus helpers, so that all operators handle nulls and duplicate ids consistently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    xxhash64,
)

from commerce_lake.operators.keys import keep_first

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped, since no result could reference them. Among rows with the same
    id, the one whose text sorts highest is kept. Texts are shuffled only if a check on the id
    column finds duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return docs_with_id
    nested_docs = docs_with_id.select("doc_id", struct("*").alias("row"))
    order_by = [desc_nulls_last("row.text"), xxhash64(to_json("row"))]
    return keep_first(nested_docs, ["doc_id"], order_by).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    Null and duplicate ids are removed by ``deduplicate_by_doc_id``. Other columns are dropped so
    that their names cannot collide with an operator's own columns.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def matches(text: Column | str, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a regex."""
    return regexp_extract_all(text, lit(pattern), 0)
