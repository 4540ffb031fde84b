"""Remove near-duplicates of passages from earlier documents using compact windows.

In the Cartesian tree of a text's shingle hashes, each node is the minimum of its subtree's range.
All passages in that range that contain the node share its min-hash, so one compact window represents
them all (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023). The steps are:

1. Match each window with the first window in the corpus that has the same min-hash.
2. Flag passages where the matched windows of enough hash functions overlap. An interval join
   attaches the positions of those first windows, and the passage is verified against each by
   Jaccard similarity.
3. Run the exact join in ``passage_join`` on all flagged passages not found equal to an earlier one,
   including those in first windows. A first window can mask the true source: it may be a chance
   match, or the original of a copy that was itself copied and edited.

A passage is therefore detected whenever it shares enough min-hashes with a similar earlier one, no
matter how many other passages also contain them. Verbatim duplicates share all their min-hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
)

from commerce_lake.llm.blocks import (
    TextBlock,
    to_binary_array,
    flatten_to_bytes,
    hash_multipliers,
    concat_ranges,
    find_run_bounds,
    sliding_minimum,
    iter_text_blocks,
    find_true_runs,
)
from commerce_lake.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    matches,
    select_texts,
)
from commerce_lake.llm.intervals import let, merge_intervals, overlap_join, attach_spans
from commerce_lake.llm.occurrences import build_occurrences, find_shared_occurrences
from commerce_lake.llm.passage_join import (
    count_distinct_in_windows,
    find_earliest_sources,
)
from commerce_lake.llm.shingles import SHINGLE_WORDS, shingle_hashes
from commerce_lake.llm.workspace import store
from commerce_lake.operators.skew import salted_lookup

MIN_WORDS, SIMILARITY_PERCENT = 50, 80
# Passages with similarity 0.8 share at least four of eight min-hashes with 99% probability.
N_HASHES, MIN_VOTES = 8, 4
HASH_BYTES, CELL, ROWS_PER_BATCH = 4, 2048, 256


def find_near_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    percent: int = SIMILARITY_PERCENT,
    n_hashes: int = N_HASHES,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return maximal near-duplicate word spans as ``doc_id, start, end, source_id``.

    A span merges passages of ``min_words`` words whose five-word shingles have a Jaccard similarity
    of at least ``percent`` with an equal-length passage in a document with a lower id.
    ``source_id`` is the earliest source. First occurrences and repeats within a single document are
    not reported. Null, empty and too-short texts have no spans, long texts are never truncated, and
    empty input returns no rows. See ``select_texts`` for the handling of id edge cases and extra
    columns.
    """
    if min_words <= SHINGLE_WORDS:
        raise ValueError(f"min_words must be more than {SHINGLE_WORDS}")
    texts = select_texts(docs)
    width = min_words - SHINGLE_WORDS + 1
    extract = partial(_hash_windows, width=width, n_hashes=n_hashes)
    # The intervals below cover passage start positions (first shingles), not full word spans.
    matched = find_shared_occurrences(
        texts, extract, keys_per_byte=n_hashes / (3 * width)
    ).select(
        "doc_id",
        col("first_doc").alias("source_id"),
        (col("first_position") - col("position")).alias("shift"),
        greatest("start", col("position") - width + 1).alias("start"),
        (least("position", col("end") - width) + 1).alias("end"),
    )
    flagged = store(
        _find_covered_runs(matched.withColumn("weight", lit(1)), min_votes), "suspects"
    )
    alignments = merge_intervals(
        matched.filter("source_id < doc_id"), ["doc_id", "source_id", "shift"]
    )
    candidates = store(
        overlap_join(alignments, flagged, ["doc_id"], CELL)
        .withColumn("start", greatest("start", "other_start"))
        .withColumn("end", least("end", "other_end"))
        .drop("other_start", "other_end"),
        "candidate-passages",
    )

    required_ids = (
        flagged.select("doc_id").union(candidates.select("source_id")).distinct()
    )
    shingled = store(
        _compute_shingle_hashes(texts.join(required_ids, "doc_id", "left_semi")),
        "shingled-texts",
    )
    verified = store(
        _verify_candidates(candidates, shingled, width, percent), "verified-passages"
    )
    unresolved = _with_hashes(
        _subtract_intervals(flagged, verified.filter("equal")), shingled, width
    )
    extra_matches = find_earliest_sources(
        store(unresolved, "novel-passages"), width, percent
    )
    all_matches = verified.drop("equal").unionByName(extra_matches)
    word_spans = all_matches.withColumn("end", col("end") + min_words - 1)
    merged = merge_intervals(
        word_spans, ["doc_id"], F.min("source_id").alias("source_id")
    )
    return store(merged, "repeated-passages")


def remove_near_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Remove near-duplicate passages and return ``doc_id, text, spans, kept`` per document.

    ``spans`` holds the results of ``find_near_duplicate_passages``. ``kept`` is the text with those
    words and their trailing whitespace removed.
    """
    passages = find_near_duplicate_passages(docs, min_words, percent)
    spans = col("spans")

    def remove_spans(words: Column) -> Column:
        def get_gap_text(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], size(words))
            return array_join(F.slice(words, start + 1, end - start), "")

        return array_join(transform(sequence(lit(0), size(spans)), get_gap_text), "")

    cleaned_text = let(
        matches("text", f"[{WHITESPACE_CHARS}]*{WORD_PATTERN}[{WHITESPACE_CHARS}]*"),
        remove_spans,
    )
    return attach_spans(
        select_texts(docs), passages, "start", "end", "source_id"
    ).withColumn("kept", when(size(spans) > 0, cleaned_text).otherwise(col("text")))


def find_compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each document's Cartesian tree that span at least ``width`` hashes.

    Returns the nodes with the starts and ends of their ranges. Only the upper 32 bits of each hash
    are compared, and on ties the first is the parent. The tree is built bottom-up so that repeated
    hashes cannot degrade performance: the nodes are the minima of sliding windows of ``width``
    hashes, and each node's range ends at the nearest smaller nodes, which are its ancestors.
    """
    values = hashes.view(np.int64) & -(2**32) | np.arange(len(hashes))
    passage_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0)
    )
    minima = sliding_minimum(values, width)[passage_starts]
    minima = minima[find_run_bounds(minima)[:-1]]
    nodes = minima & 2**32 - 1

    padded_nodes = np.concatenate([[-1], nodes, [len(hashes)]])
    left = padded_nodes[_previous_smaller_indices(minima) + 1]
    right = padded_nodes[len(nodes) - _previous_smaller_indices(minima[::-1])[::-1]]
    doc_idx = np.searchsorted(bounds, nodes, "right") - 1
    return (
        nodes,
        np.maximum(left + 1, bounds[doc_idx]),
        np.minimum(right, bounds[doc_idx + 1]),
    )


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of the nearest smaller value to the left, or -1, using binary lifting."""
    sparse_table = [np.concatenate([[np.iinfo(np.int64).min], values])]
    while (step := 2 ** (len(sparse_table) - 1)) < len(values):
        minima = sparse_table[-1]
        sparse_table.append(
            np.concatenate([minima[:step], np.minimum(minima[step:], minima[:-step])])
        )
    indices = np.arange(len(values))
    for level, minima in reversed(list(enumerate(sparse_table))):
        indices -= (minima[indices] > values) * 2**level
    return indices - 1


def _hash_windows(block: TextBlock, width: int, n_hashes: int) -> np.ndarray:
    shingles, bounds = shingle_hashes(block)
    keys, windows = [], []
    for factor in hash_multipliers(n_hashes):
        hashes = shingles * factor
        windows.append(find_compact_windows(hashes, bounds, width))
        keys.append(hashes[windows[-1][0]])
    offsets = np.concatenate(windows, axis=1)
    doc_idx = np.searchsorted(bounds, offsets[0], "right") - 1
    return build_occurrences(
        np.concatenate(keys), block.doc_ids[doc_idx], *(offsets - bounds[doc_idx])
    )


def _find_covered_runs(intervals: DataFrame, at_least: int) -> DataFrame:
    """Find each document's ranges where the total interval ``weight`` is ``at_least`` or more."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        intervals.selectExpr(
            "doc_id", "stack(2, start, weight, end, -weight) AS (start, step)"
        )
        .withColumn("enough", F.sum("step").over(doc_window) >= at_least)
        .withColumn("was_enough", lag("enough", default=False).over(doc_window))
        .filter("enough != was_enough")
        .withColumn("end", lead("start").over(doc_window))
        .filter("enough")
        .select("doc_id", "start", "end")
    )


def _subtract_intervals(intervals: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the parts of ``intervals`` not covered by any interval in ``excluded``."""
    weighted = intervals.selectExpr("doc_id", "start", "end", "1 AS weight")
    return _find_covered_runs(
        weighted.union(excluded.selectExpr("doc_id", "start", "end", "-1")), at_least=1
    )


def _compute_shingle_hashes(texts: DataFrame) -> DataFrame:
    """Pack fixed-width shingle hashes into binary ``hashes`` so Spark can slice out any passage."""

    def pack_hashes(block: TextBlock) -> pa.RecordBatch:
        hashes, bounds = shingle_hashes(block)
        packed = to_binary_array(hashes.astype(np.uint32), bounds)
        return pa.record_batch({"doc_id": block.doc_ids, "hashes": packed})

    return texts.mapInArrow(
        lambda batches: map(pack_hashes, iter_text_blocks(batches)),
        "doc_id bigint, hashes binary",
    )


def _slice_hashes(start: Column, count: Column | int) -> Column:
    return substring("hashes", HASH_BYTES * start + 1, HASH_BYTES * count)


def _verify_candidates(
    candidates: DataFrame, shingled: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return candidate subranges that meet the threshold; ``equal`` marks identical shingle sets."""
    start = col("start")
    count = col("end") - col("start") + width - 1
    sources = shingled.withColumnRenamed("doc_id", "source_id")
    shift = col("shift")
    source_end = (length("hashes") / HASH_BYTES).cast("int") - width + 1
    aligned = (
        salted_lookup(candidates, sources, ["source_id"], "inner", "doc_id")
        .withColumn("start", greatest(start, -shift))
        .withColumn("end", least("end", source_end - shift))
        .filter("start < end")
        .withColumn("theirs", _slice_hashes(start + shift, count))
        .drop("hashes")
        .join(shingled, "doc_id")
        .select(
            "doc_id",
            "source_id",
            "start",
            "theirs",
            _slice_hashes(start, count).alias("ours"),
        )
    )

    def find_similar_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (doc_hashes, bounds), (source_hashes, _) = flatten_to_bytes(
            batch["ours"]
        ), flatten_to_bytes(batch["theirs"])
        doc_hashes = doc_hashes.view(np.uint32)
        source_hashes = source_hashes.view(np.uint32)
        bounds = bounds // HASH_BYTES
        union_size = count_distinct_in_windows(
            np.stack([doc_hashes, source_hashes], axis=1).ravel(), 2 * width
        )[::2]
        overlap = (
            count_distinct_in_windows(doc_hashes, width)
            + count_distinct_in_windows(source_hashes, width)
            - union_size
        )
        is_similar = 100 * overlap >= percent * union_size
        is_similar[
            concat_ranges(bounds[1:] - width + 1, np.full(len(batch), width - 1))
        ] = False
        for is_equal in (False, True):
            starts, ends = find_true_runs(
                is_similar & ((overlap == union_size) == is_equal)
            )
            row_idx = np.searchsorted(bounds, starts, "right") - 1
            offsets = batch["start"].to_numpy()[row_idx] - bounds[row_idx]
            result = batch.select(["doc_id", "source_id"]).take(row_idx)
            result = result.append_column(
                "start", pa.array(starts + offsets, pa.int32())
            )
            result = result.append_column("end", pa.array(ends + offsets, pa.int32()))
            yield result.append_column("equal", pa.repeat(is_equal, len(row_idx)))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), ROWS_PER_BATCH):
                yield from find_similar_runs(batch.slice(offset, ROWS_PER_BATCH))

    return aligned.mapInArrow(
        verify_batches,
        "doc_id bigint, source_id bigint, start int, end int, equal boolean",
    )


def _with_hashes(intervals: DataFrame, shingled: DataFrame, width: int) -> DataFrame:
    """Split intervals into bounded chunks and attach the shingle ``hashes`` of their passages."""
    start, end = col("start"), col("end")
    return (
        intervals.withColumn("start", explode(sequence(start, end - 1, lit(CELL))))
        .withColumn("end", least(end, start + CELL))
        .join(shingled, "doc_id")
        .withColumn("hashes", _slice_hashes(start, end - start + width - 1))
    )
