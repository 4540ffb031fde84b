"""Exact substring deduplication across documents, using a distributed suffix array.

Only suffixes that share their first 50 bytes need to be adjacent, so the array is built in
independent shards that never need merging:

1. A suffix's anchor is its minimizer: the minimum hash of the n-grams in those bytes. Equal
   prefixes have equal anchors, so suffixes whose anchor occurs in no other document are pruned.
2. The remaining suffixes are sharded by their anchor's first occurrence. This co-locates equal
   prefixes, and a duplicated passage is shuffled as a whole rather than one suffix at a time.
3. Each shard is sorted by the difference-cover algorithm, and adjacent prefixes are compared byte
   for byte. Hashes are used only for routing, so collisions cost time but never change the result.
4. A passage shared by very many documents is split across shards, and the prefixes that occur first
   within their own shard are then compared across shards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from commerce_lake.llm.blocks import (
    GOLDEN_RATIO,
    TextBlock,
    to_binary_array,
    sliding_uint64,
    flatten_to_bytes,
    concat_ranges,
    find_run_bounds,
    sliding_minimum,
    find_true_runs,
)
from commerce_lake.llm.corpus import select_texts
from commerce_lake.llm.intervals import replace_spans, merge_intervals, attach_spans
from commerce_lake.llm.occurrences import build_occurrences, find_shared_occurrences
from commerce_lake.llm.suffix_array import suffix_array
from commerce_lake.llm.workspace import store
from commerce_lake.operators.skew import salted_lookup, shuffle_partitions

MIN_BYTES = 50
SHARD_BYTES = 2**17
# Copies of a passage are salted across shards once they exceed this multiple of the shard size.
FREQUENT_ANCHOR_THRESHOLD = 8
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "prefix": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id, start, end`` for each maximal span of repeated UTF-8 bytes.

    A byte is repeated if it is part of a ``min_bytes``-long substring that also occurs in a
    document with a lower id, so first occurrences and repeats within a single document are not
    reported. Texts that are null, empty or shorter than ``min_bytes`` have no spans, long texts are
    not truncated, and empty input returns no rows. See ``select_texts`` for how null or duplicate
    ids and extra columns are handled.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_texts(docs)
    passages = _shard_passages(texts, min_bytes, shard_bytes)
    passage_data = substring("data", col("start") + 1, col("end") - col("start"))
    shard_results = store(
        texts.select("doc_id", col("text").cast("binary").alias("data"))
        .join(passages, "doc_id")
        .select("shard", "doc_id", "start", "crowded", passage_data.alias("data"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, min_bytes),
            "doc_id bigint, start int, end int, prefix binary",
        ),
        "repeated-bytes",
    )
    candidates = shard_results.filter("prefix IS NOT NULL")
    first_docs = candidates.groupBy("prefix").agg(F.min("doc_id").alias("first_doc"))
    with_first_doc = salted_lookup(
        candidates, first_docs, ["prefix"], "inner", "doc_id"
    )
    cross_shard_repeats = with_first_doc.filter("doc_id > first_doc").drop("first_doc")
    return merge_intervals(
        shard_results.filter("prefix IS NULL").unionByName(cross_shard_repeats),
        ["doc_id"],
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, the original ``text``, the removed ``spans`` and the remaining bytes as
    ``kept``, which is binary because a span may end mid-character.
    """
    texts_with_spans = attach_spans(
        select_texts(docs), find_repeated_spans(docs, min_bytes), "start", "end"
    )
    return texts_with_spans.withColumn("kept", replace_spans(col("text"), col("spans")))


def _shard_passages(texts: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Find the byte ranges that may contain repeated prefixes and assign each a ``shard``."""
    gram_bytes = 8 * max(min_bytes // 16, 1)
    anchors = find_shared_occurrences(
        texts,
        partial(_find_anchor_runs, min_bytes=min_bytes, gram_bytes=gram_bytes),
        keys_per_byte=2 / (min_bytes - gram_bytes + 2),
    )
    origin_key = xxhash64("first_doc", floor(col("first_position") / shard_bytes))
    runs = anchors.select("doc_id", origin_key.alias("origin"), "start", "end")
    passages = store(
        merge_intervals(runs, ["doc_id", "origin"])
        .withColumn(
            "start", explode(sequence("start", col("end") - 1, lit(shard_bytes)))
        )
        .withColumn("end", least("end", col("start") + shard_bytes) + min_bytes - 1),
        "candidate-passages",
    )

    n_bytes = F.sum(col("end") - col("start"))
    n_shards = math.ceil((passages.agg(n_bytes).first()[0] or 0) / shard_bytes)
    n_salts = ceil(n_bytes / (FREQUENT_ANCHOR_THRESHOLD * shard_bytes))
    skewed_keys = (
        passages.groupBy("origin").agg(n_salts.alias("n_parts")).filter("n_parts > 1")
    )
    salt = pmod(xxhash64("doc_id", "start"), col("n_parts"))
    shard = pmod(
        xxhash64("origin", salt), lit(max(n_shards, shuffle_partitions(texts)))
    )
    return salted_lookup(passages, skewed_keys, ["origin"], "left", "doc_id").select(
        "doc_id",
        "start",
        "end",
        shard.alias("shard"),
        salt.isNotNull().alias("crowded"),
    )


def _find_anchor_runs(block: TextBlock, min_bytes: int, gram_bytes: int) -> np.ndarray:
    """Find the runs of consecutive suffixes that share an anchor."""
    word_hashes = sliding_uint64(block.data) * GOLDEN_RATIO
    word_hashes ^= word_hashes >> np.uint64(32)
    gram_hashes = np.zeros(max(len(word_hashes) - gram_bytes + 1, 0), np.uint64)
    for offset in range(0, gram_bytes, 8):
        gram_hashes += word_hashes[offset : offset + len(gram_hashes)]
        gram_hashes *= GOLDEN_RATIO
    anchors = sliding_minimum(
        gram_hashes.view(np.int64), min_bytes - gram_bytes + 1
    ).view(np.uint64)

    bounds = np.sort(np.concatenate([find_run_bounds(anchors), block.bounds]))
    doc_indices = np.searchsorted(block.bounds[1:-1], bounds[:-1], "right")
    ends = np.minimum(bounds[1:], block.bounds[doc_indices + 1] - min_bytes + 1)
    valid_runs = np.flatnonzero(bounds[:-1] < ends)
    doc_offsets = block.bounds[doc_indices[valid_runs]]
    starts = bounds[valid_runs] - doc_offsets
    ends = ends[valid_runs] - doc_offsets
    return build_occurrences(
        anchors[bounds[valid_runs]],
        block.doc_ids[doc_indices[valid_runs]],
        starts,
        starts,
        ends,
    )


def _search_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans repeated within a shard, plus the prefixes that need a cross-shard check."""
    data, bounds = flatten_to_bytes(shard["data"])
    lengths = np.diff(bounds)
    doc_ids = shard["doc_id"].to_numpy()
    has_prefix = np.zeros(len(data), bool)
    has_prefix[concat_ranges(bounds[:-1], lengths - min_bytes + 1)] = True
    suffixes = suffix_array(data.astype(np.int64) + 1, depth=min_bytes)
    suffixes = suffixes.compress(has_prefix[suffixes])

    words = sliding_uint64(data).copy()
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[0] = True
    for offset in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        prefix_words = words[offset:].take(suffixes)
        is_group_start[1:] |= prefix_words[1:] != prefix_words[:-1]
    suffix_doc_ids = np.repeat(doc_ids, lengths)[suffixes]
    first_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_group_start))
    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes] = suffix_doc_ids > first_doc_ids[np.cumsum(is_group_start) - 1]

    def build_match_table(
        starts: np.ndarray, ends: np.ndarray, prefixes: pa.Array
    ) -> pa.Table:
        passage_indices = np.searchsorted(bounds, starts, "right") - 1
        shift = (shard["start"].to_numpy() - bounds[:-1])[passage_indices]
        return pa.table(
            [doc_ids[passage_indices], starts + shift, ends + shift, prefixes],
            schema=_MATCH_SCHEMA,
        )

    starts, ends = find_true_runs(is_repeat)
    local_repeats = build_match_table(
        starts, ends + min_bytes - 1, pa.nulls(len(starts), pa.binary())
    )
    starts = np.flatnonzero(
        has_prefix & ~is_repeat & np.repeat(shard["crowded"].to_numpy(), lengths)
    )
    prefixes = np.lib.stride_tricks.sliding_window_view(data, min_bytes)[starts].ravel()
    prefixes = to_binary_array(prefixes, min_bytes * np.arange(len(starts) + 1))
    return pa.concat_tables(
        [local_repeats, build_match_table(starts, starts + min_bytes, prefixes)]
    )
