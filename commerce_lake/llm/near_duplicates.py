"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs separate min-hashes for every hash table. Here each document gets a few
half-keys, and every pair of them forms the key of one table (Andoni and Indyk, 2006), so 96
min-hashes cover 276 tables that would otherwise need 2,208. Two documents with similarity 0.85 share
no bucket about once in two million times. Every match is verified against the full shingle sets.

Buckets are never expanded into all pairs. Members are first compared with the bucket's lowest id,
which resolves nearly all buckets. Documents in the remaining ones go through an exact prefix filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    xxhash64,
)

from commerce_lake.llm.blocks import (
    TextBlock,
    lengths_to_bounds,
    hash_multipliers,
    mix64,
    iter_text_blocks,
)
from commerce_lake.llm.corpus import deduplicate_by_doc_id, select_texts
from commerce_lake.llm.id_joins import join_on_doc_id, exclude_doc_ids
from commerce_lake.llm.shingles import shingle_hashes
from commerce_lake.llm.workspace import store
from commerce_lake.operators.components import connected_components
from commerce_lake.operators.keys import lookup
from commerce_lake.operators.skew import salted_lookup

SIMILARITY_PERCENT = 85
HALF_KEYS, HASHES_PER_HALF = 24, 4


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    half_keys: int = HALF_KEYS,
    hashes_per_half: int = HASHES_PER_HALF,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    Documents match if their five-word shingle sets have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the lowest id in the connected component of matches, and that
    document is marked ``kept``.

    Null, empty and blank texts have no shingles and never match. Texts are never truncated, and
    exact duplicates need no pairwise comparisons. Empty input returns no rows. See ``select_texts``
    for the handling of id edge cases and extra columns.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = select_texts(docs)
    signatures = store(
        _compute_signatures(texts, half_keys, hashes_per_half), "minhash-signatures"
    )
    non_empty = signatures.filter("n_shingles > 0")
    duplicates = store(
        _pair_with_lowest_id(non_empty.select("doc_id", "set_key"), "set_key"),
        "equal-sets",
    )
    buckets = store(
        _build_lsh_keys(non_empty.join(duplicates, "doc_id", "left_anti")),
        "minhash-buckets",
    )
    candidates = store(
        _pair_with_lowest_id(buckets, "key").distinct(), "minhash-candidates"
    )

    candidate_ids = candidates.selectExpr(
        "explode(array(doc_id, other_id)) AS doc_id"
    ).distinct()
    shingle_sets = store(
        _build_shingle_sets(join_on_doc_id(texts, candidate_ids, "left_semi")),
        "shingle-sets",
    )
    groups = connected_components(
        _verify_pairs(candidates, shingle_sets, percent), "doc_id", "other_id"
    )

    unresolved = store(
        join_on_doc_id(
            shingle_sets, _find_unresolved_candidates(candidates, groups), "inner"
        ),
        "unsettled-sets",
    )
    if not unresolved.isEmpty():
        extra_candidates = store(
            _prefix_filter(unresolved, percent), "further-candidates"
        )
        edges = _verify_pairs(
            extra_candidates, unresolved.drop("component"), percent
        ).union(groups)
        groups = connected_components(edges, "doc_id", "other_id")

    # Exact duplicates inherit their original's component. Salt the join: that id can be a hot key.
    original_groups = groups.toDF("other_id", "component")
    duplicate_groups = salted_lookup(
        duplicates, original_groups, ["other_id"], "left", "doc_id"
    )
    all_groups = groups.union(
        duplicate_groups.select("doc_id", coalesce("component", "other_id"))
    )
    return _with_component(signatures, all_groups).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Apply ``deduplicate_by_doc_id``, then return each group's lowest-id row unchanged."""
    dropped = find_near_duplicate_groups(docs, percent).filter("NOT kept")
    return exclude_doc_ids(deduplicate_by_doc_id(docs), dropped)


def _distinct_shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = shingle_hashes(block)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return hashes[is_new[:-1]], lengths_to_bounds(is_new[:-1])[bounds]


def _compute_signatures(
    texts: DataFrame, half_keys: int, hashes_per_half: int
) -> DataFrame:
    """Compute each document's distinct shingle count, 128-bit set fingerprint and half-keys."""
    multipliers = hash_multipliers(half_keys * hashes_per_half).astype(np.uint32)

    def compute_block_signatures(block: TextBlock) -> pa.RecordBatch:
        hashes, bounds = _distinct_shingles(block)
        sizes = np.diff(bounds)
        starts = bounds[:-1][sizes > 0]
        hashes32 = hashes.astype(np.uint32)
        min_hashes = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        keys = mix64(np.arange(half_keys, dtype=np.uint64))[:, None]
        for min_hash_slice in min_hashes.reshape(
            hashes_per_half, half_keys, len(starts)
        ):
            keys = mix64(keys + min_hash_slice)
        sums = [np.add.reduceat(values, starts) for values in (hashes, mix64(hashes))]

        def to_list_array(columns: np.ndarray) -> pa.Array:
            lengths = len(columns) * (sizes > 0)
            return pa.ListArray.from_arrays(
                lengths_to_bounds(lengths), columns.T.ravel().view(np.int64)
            )

        columns = [
            block.doc_ids,
            sizes,
            to_list_array(np.array(sums)),
            to_list_array(keys),
        ]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "halves"])

    return texts.mapInArrow(
        lambda batches: map(compute_block_signatures, iter_text_blocks(batches)),
        "doc_id bigint, n_shingles bigint, set_key array<bigint>, halves array<bigint>",
    )


def _build_shingle_sets(texts: DataFrame) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, bounds = _distinct_shingles(block)
            shingles = pa.ListArray.from_arrays(bounds, hashes.view(np.int64))
            yield pa.record_batch({"doc_id": block.doc_ids, "shingles": shingles})

    return texts.mapInArrow(extract_shingles, "doc_id bigint, shingles array<bigint>")


def _build_lsh_keys(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id, key`` for each pair of half-keys, skipping those that occur only once."""
    half_keys = signatures.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = (
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    return (
        salted_lookup(half_keys, shared_half_keys, ["half"], "left_semi", "doc_id")
        .groupBy("doc_id")
        .agg(collect_list("half").alias("halves"))
        .withColumn("first", explode("halves"))
        .withColumn("second", explode("halves"))
        .filter("first < second")
        .select("doc_id", xxhash64("first", "second").alias("key"))
    )


def _pair_with_lowest_id(members: DataFrame, key: str) -> DataFrame:
    """Pair each document with the lowest id sharing its key (``other_id``), excluding self-pairs."""
    min_ids = members.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), count("*").alias("size")
    )
    joined = salted_lookup(
        members, min_ids.filter("size > 1"), [key], "inner", "doc_id"
    )
    return joined.filter("doc_id != other_id").select("doc_id", "other_id")


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    other_sets = shingle_sets.toDF("other_id", "other_shingles")
    with_other_set = salted_lookup(pairs, other_sets, ["other_id"], "inner", "doc_id")
    joined = salted_lookup(
        with_other_set, shingle_sets, ["doc_id"], "inner", "other_id", drawn_from=pairs
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("other_shingles")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "doc_id", "other_id"
    )


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``doc_id`` if it is in no group."""
    joined = df.join(groups.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_candidates(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``doc_id, component`` for bucket members that may match but have not been compared.

    Every member has already been compared with the lowest id, so a bucket is unresolved only if
    the remaining members span multiple components.
    """
    members = _with_component(candidates, groups)
    split_buckets = (
        members.groupBy("other_id")
        .agg((F.min("component") != F.max("component")).alias("divided"))
        .filter("divided")
    )
    unresolved = salted_lookup(
        members, split_buckets, ["other_id"], "left_semi", "doc_id", candidates
    )
    return unresolved.drop("other_id").distinct()


def _prefix_filter(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that could still meet the similarity threshold.

    With shingles ordered rarest first, a pair's overlap is bounded by ``rest``, the length of either
    set's suffix from their first common shingle (Xiao et al., "Efficient Similarity Joins", 2008).
    This prunes documents that only share a template. Prefix entries with the same shingle,
    component, size and ``rest`` are deduplicated before the join, which avoids comparing a large
    component with itself.
    """
    doc_shingles = shingle_sets.select(
        "doc_id",
        "component",
        size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = (
        doc_shingles.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            expr("min(component) != max(component) AS shared"),
        )
        .filter("shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    join_keys = ["shingle", "component", "size", "rest"]
    prefixes = store(
        salted_lookup(doc_shingles, frequencies, ["shingle"], "inner", "doc_id")
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .filter(100 * col("rest") >= percent * col("size"))
        .select("doc_id", *join_keys),
        "set-prefixes",
    )
    other_join_keys = ["shingle", "other_component", "other_size", "other_rest"]
    index_prefixes = prefixes.filter(
        (100 + percent) * col("rest") >= 2 * percent * col("size")
    )
    index_prefixes = index_prefixes.toDF("other_id", *other_join_keys)
    prefix_matches = (
        lookup(
            prefixes.select(join_keys).distinct(),
            index_prefixes.select(other_join_keys).distinct(),
            ["shingle"],
            "inner",
        )
        .filter("component != other_component")
        .filter(
            "other_size < size OR (other_size = size AND other_component < component)"
        )
        .filter(
            f"{100 + percent} * least(rest, other_rest) >= {percent} * (size + other_size)"
        )
    )
    pairs = lookup(
        lookup(prefixes, prefix_matches, join_keys, "inner"),
        index_prefixes,
        other_join_keys,
        "inner",
    )
    return pairs.select("doc_id", "other_id").distinct()
