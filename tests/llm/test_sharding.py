"""Test the hash directory against recursive bucket splitting, and check shard size limits."""

import random
from collections import Counter, defaultdict

from commerce_lake.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    write_shards,
)
from commerce_lake.sources.literals import literal_table
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text


def split(rows, max_bytes, depth=0):
    if sum(size for _, size in rows) <= max_bytes or len({key for key, _ in rows}) == 1:
        return {(depth, key >> HASH_BITS - depth) for key, _ in rows}
    buckets = (
        [x for x in rows if x[0] >> HASH_BITS - depth - 1 & 1 == bit] for bit in (0, 1)
    )
    return set().union(*(split(bucket, max_bytes, depth + 1) for bucket in buckets))


def test_only_oversized_buckets_are_split(spark):
    rng = random.Random(1)
    rows = [(rng.getrandbits(HASH_BITS), rng.randint(0, 60)) for _ in range(300)]
    rows += [(6, 70), (7, 70), (2**40, 500)]
    directory = build_directory(
        literal_table(spark, rows, "hash bigint, n_bytes bigint"), 100
    )
    assert sorted(directory.select("depth", "prefix").collect()) == sorted(
        split(rows, 100)
    )


def test_writes_each_row_once_within_shard_size_limit(spark, sample_rows, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *sample_rows,
        (1000, generate_text(1, 30_000)),
        *[(None, generate_text(2, 400))] * 100,
    ]
    docs = corpus(spark, rows)
    written = write_shards(docs, str(tmp_path / "shards"), max_bytes=50_000).collect()
    assert Counter(row.row for row in written) == Counter(docs.collect())
    sizes_by_shard = defaultdict(list)
    for row in written:
        sizes_by_shard[row.shard].append(len((row.row.text or "").encode()))
    assert all(
        sum(sizes) <= 50_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)


def test_adding_documents_only_splits_existing_shards(spark, sample_rows):
    before, after = (
        dict(
            assign_shards(corpus(spark, rows), 50_000)
            .select("row.doc_id", "shard")
            .collect()
        )
        for rows in (sample_rows[:120], sample_rows)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(corpus(spark, []), str(tmp_path / "shards")).isEmpty()


def test_non_adjacent_duplicate_rows_fill_overflow_pages(spark, tmp_path):
    docs = spark.range(0, 2_000, numPartitions=1).selectExpr(
        "if(id % 20 = 0, -1, id) AS doc_id",
        "if(id % 20 = 0, repeat('x', 100), '') AS text",
    )
    written = write_shards(docs, f"{tmp_path}/shards", max_bytes=1_000)
    rows_per_page = [
        n
        for _, n in written.filter("row.doc_id = -1").groupBy("shard").count().collect()
    ]
    assert (sum(rows_per_page), max(rows_per_page)) == (100, 10)
    assert len(rows_per_page) <= 11
