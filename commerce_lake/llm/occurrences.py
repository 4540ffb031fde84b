"""Find hashed keys that occur in multiple documents, and the first occurrence of each, at scale.

The passage operators emit a key every few words, and most keys occur only once. Occurrences are
therefore packed into binary values for the shuffle, and only shared keys are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from commerce_lake.llm.blocks import (
    TextBlock,
    to_binary_array,
    lengths_to_bounds,
    flatten_to_bytes,
    mix64,
    concat_ranges,
    find_run_bounds,
    iter_text_blocks,
)
from commerce_lake.llm.corpus import total_bytes
from commerce_lake.llm.workspace import store
from commerce_lake.operators.skew import salted_lookup, shuffle_partitions

# An occurrence of a key at ``position`` in a document, representing the range ``start`` to ``end``.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("part", "i1"),
        ("position", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
    ]
)
# For a hot key in a batch, only the earliest occurrence (the delegate) goes to the key's bucket.
# The rest (the followers) go to a salted bucket and are joined to the delegate's result later.
SINGLE, DELEGATE, FOLLOWER = range(3)
FREQUENT_KEY_THRESHOLD = 8
BATCH_SIZE = BUCKET_SIZE = 2**18


def build_occurrences(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Build an ``OCCURRENCE_DTYPE`` array. Ranges use relative offsets, which compress well."""
    records = np.zeros(len(keys), OCCURRENCE_DTYPE)
    records["key"], records["doc_id"], records["position"] = (
        mix64(keys),
        doc_ids,
        positions,
    )
    records["before"], records["after"] = positions - starts, ends - positions
    return records


def find_shared_occurrences(
    texts: DataFrame, extract: Callable[[TextBlock], np.ndarray], keys_per_byte: float
) -> DataFrame:
    """Return every occurrence of the keys that ``extract`` finds in more than one document.

    The columns are ``doc_id, position, start, end``, plus ``first_doc, first_position`` for the
    key's earliest position in the document with the lowest id. ``keys_per_byte`` is only used to
    size the buckets. To avoid skew, a hot key's occurrences are never gathered in one bucket; they
    go through a salted join as one row per batch.
    """
    estimated_keys = total_bytes(texts) * keys_per_byte
    n_buckets = max(math.ceil(estimated_keys / BUCKET_SIZE), shuffle_partitions(texts))

    def extract_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _batch_occurrences(map(extract, iter_text_blocks(batches))):
            yield _partition_into_buckets(records, n_buckets)

    shared_keys = store(
        texts.mapInArrow(extract_and_partition, "bucket bigint, packed binary")
        .groupBy("bucket")
        .applyInArrow(
            _find_shared_in_bucket,
            "part tinyint, key bigint, first_doc bigint, first_position int,"
            " places array<struct<doc_id: bigint, position: int, start: int, end: int>>",
        ),
        "shared-keys",
    )
    first_occurrence_cols = ["first_doc", "first_position"]
    delegates = shared_keys.filter(shared_keys.part == DELEGATE).select(
        "key", *first_occurrence_cols
    )
    followers = shared_keys.filter(shared_keys.part == FOLLOWER).select("key", "places")
    joined_followers = salted_lookup(
        followers, delegates, ["key"], "inner", col("places")[0]
    )
    resolved = shared_keys.filter(shared_keys.part != FOLLOWER).drop("part")
    return resolved.unionByName(joined_followers).select(
        inline("places"), *first_occurrence_cols
    )


def _batch_occurrences(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array.view(np.uint8))
        size += len(array)
        if size >= BATCH_SIZE:
            yield np.concatenate(buffer).view(OCCURRENCE_DTYPE)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer).view(OCCURRENCE_DTYPE)


def _group_by_key(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return occurrences sorted by key, plus each key's start, count and multi-document flag."""
    records = records.take(np.argsort(records["key"]))
    bounds = find_run_bounds(records["key"])
    doc_changes = np.concatenate(
        [[0], np.cumsum(records["doc_id"][1:] != records["doc_id"][:-1])]
    )
    is_shared = doc_changes[bounds[1:] - 1] > doc_changes[bounds[:-1]]
    return records, bounds[:-1], np.diff(bounds), is_shared


def _find_earliest_indices(
    records: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the index of the earliest occurrence in each of the given key groups."""
    indices = concat_ranges(starts, counts)
    offsets = np.cumsum(counts) - counts
    doc_ids = records["doc_id"][indices]
    in_first_doc = doc_ids == np.repeat(np.minimum.reduceat(doc_ids, offsets), counts)
    sort_keys = records["position"][indices].astype(np.int64) << 32 | indices
    return (
        np.minimum.reduceat(np.where(in_first_doc, sort_keys, 2**63 - 1), offsets)
        & 2**32 - 1
    )


def _partition_into_buckets(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    records, starts, counts, is_shared = _group_by_key(records)
    is_hot_key = is_shared & (counts >= FREQUENT_KEY_THRESHOLD)
    starts = starts[is_hot_key]
    counts = counts[is_hot_key]
    hot_idx = concat_ranges(starts, counts)
    delegate_idx = _find_earliest_indices(records, starts, counts)
    records["part"][hot_idx], records["part"][delegate_idx] = FOLLOWER, DELEGATE

    # Salt per batch: a key's followers share a bucket within a batch, but it varies across batches.
    partition_keys = records["key"].copy()
    salted_keys = mix64(
        partition_keys[delegate_idx] + records["doc_id"][delegate_idx].view(np.uint64)
    )
    partition_keys[hot_idx], partition_keys[delegate_idx] = (
        np.repeat(salted_keys, counts),
        records["key"][delegate_idx],
    )
    buckets = ((partition_keys >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_bounds(buckets[order])
    packed = to_binary_array(records.take(order), bounds)
    return pa.record_batch({"bucket": buckets[order[bounds[:-1]]], "packed": packed})


def _find_shared_in_bucket(rows: pa.Table) -> pa.Table:
    records, starts, counts, is_shared = _group_by_key(
        flatten_to_bytes(rows["packed"])[0].view(OCCURRENCE_DTYPE)
    )
    is_shared[
        np.searchsorted(starts, np.flatnonzero(records["part"] != SINGLE), "right") - 1
    ] = True
    starts = starts[is_shared]
    counts = counts[is_shared]
    shared = records.take(concat_ranges(starts, counts))
    bounds = lengths_to_bounds(counts)
    earliest = records.take(_find_earliest_indices(records, starts, counts))
    position = shared["position"].copy()
    has_delegate = np.logical_or.reduceat(shared["part"] == DELEGATE, bounds[:-1])
    roles = np.where(has_delegate, DELEGATE, earliest["part"])
    locations = pa.StructArray.from_arrays(
        [
            shared["doc_id"].copy(),
            position,
            position - shared["before"],
            position + shared["after"],
        ],
        ["doc_id", "position", "start", "end"],
    )
    return pa.table(
        {
            "part": roles,
            "key": pa.array(earliest["key"].astype(np.int64), mask=roles == SINGLE),
            "first_doc": earliest["doc_id"].copy(),
            "first_position": earliest["position"].copy(),
            "places": pa.ListArray.from_arrays(bounds, locations),
        }
    )
