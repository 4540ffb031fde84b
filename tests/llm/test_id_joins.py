"""Test that joins with a bitmap prefilter return the same rows as plain joins."""

import pytest

from commerce_lake.llm import id_joins
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_plain_join(
    spark, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(id_joins, "BITS_PER_ID", 2)
    docs = spark.range(-500, 500).selectExpr("int(id) AS doc_id", "string(id) AS text")
    lookup = spark.range(-700, 700, 7).selectExpr("id AS doc_id", "-id AS mark")
    assert_same_rows(
        id_joins.join_on_doc_id(docs, lookup, how), docs.join(lookup, "doc_id", how)
    )
