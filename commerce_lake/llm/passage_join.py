"""Exact passage similarity join that finds each passage's earliest source without listing pairs.

Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008): with
shingles sorted rarest first, the first shingle that two similar passages share lies in a short
prefix of both, so it serves as their join key. Neighbouring passages with the same key are shuffled
as one row, called an excerpt. Shingles rarer than the key add nothing to such a pair's overlap and
are masked, which makes many variants of a template identical.

Excerpts are deduplicated, then compared with the others of their key in ascending id order until
all their passages have a source or no candidates remain. Skewed keys are split into tiles.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from commerce_lake.llm.blocks import (
    to_binary_array,
    lengths_to_bounds,
    flatten_to_bytes,
    concat_ranges,
    find_run_bounds,
    sliding_minimum,
)
from commerce_lake.llm.workspace import store
from commerce_lake.operators.skew import salted_lookup, shuffle_partitions

BLANK, NO_SOURCE = 0, np.iinfo(np.int64).max
# These limits bound memory usage per step. None of them affects the result.
RUNS_PER_STEP = 64
PAIRS_PER_STEP = 2**14
PRODUCTS_PER_STEP = 2**19
TILE_SIZE, BUCKET_SIZE, SLOTS = 1024, 4096, 2048


def find_earliest_sources(runs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id, source_id, start, end`` for passages similar to one with a lower ``doc_id``.

    ``runs`` is a materialised table of ``doc_id, start`` and the 32-bit shingle ``hashes`` from
    that position on. Any ``width`` consecutive shingles form a passage, and each output interval is
    a range of passage start positions.
    """
    excerpts = store(
        _map_arrow_batches(
            _with_shingle_frequencies(runs, width),
            partial(_prefix_filter_excerpts, width=width, percent=percent),
            "doc_id bigint, start int, key int, hashes binary, sizes binary",
        ).withColumn("excerpt", xxhash64("key", "hashes", "sizes")),
        "excerpts",
    )
    distinct_excerpts = store(
        excerpts.groupBy("key", "excerpt", "hashes", "sizes").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
        ),
        "distinct-excerpts",
    )

    def search_bucket(rows: pa.Table) -> pa.Table:
        return _search_bucket(rows, width, percent)

    n_buckets = max(
        distinct_excerpts.count() // BUCKET_SIZE, 4 * shuffle_partitions(runs)
    )
    sources = store(
        _replicate_to_tile_pairs(distinct_excerpts)
        .withColumn("bucket", pmod("meeting", lit(n_buckets)))
        .repartition(shuffle_partitions(runs), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            search_bucket, "excerpt bigint, source_id bigint, first int, beyond int"
        ),
        "excerpt-sources",
    )
    occurrences = excerpts.select("doc_id", "start", "excerpt")
    return (
        salted_lookup(occurrences, sources, ["excerpt"], "inner", "doc_id")
        .filter("source_id < doc_id")
        .selectExpr(
            "doc_id", "source_id", "start + first AS start", "start + beyond AS end"
        )
    )


def count_distinct_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct 32-bit values in the window of ``width`` starting at each position."""
    n_added = np.cumsum(
        np.bincount(_first_occurrence_windows(values, width), minlength=len(values))
    )
    return n_added - np.arange(len(values))


def _first_occurrence_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return, per position, the earliest window in which it is its value's first occurrence."""
    positions = np.arange(len(values))
    packed = np.sort(values.astype(np.int64) << 31 | positions)
    duplicates = np.flatnonzero(packed[1:] >> 31 == packed[:-1] >> 31)
    previous = np.full(len(values), -1)
    previous[packed[duplicates + 1] & 2**31 - 1] = packed[duplicates] & 2**31 - 1
    return np.maximum(previous, positions - width) + 1


def _map_arrow_batches(
    runs: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), RUNS_PER_STEP):
                yield transform(batch.slice(offset, RUNS_PER_STEP))

    return runs.mapInArrow(map_batches, schema)


def _unpack_runs(
    runs: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated hashes (never ``BLANK``), the run bounds and the passage starts."""
    data, bounds = flatten_to_bytes(runs["hashes"])
    hashes = np.maximum(data.view(np.uint32), BLANK + 1)
    bounds = bounds // hashes.itemsize
    return hashes, bounds, concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)


def _with_shingle_frequencies(runs: DataFrame, width: int) -> DataFrame:
    """Add a ``shared`` column listing each run's shingles that also occur in another document.

    Each entry has the shingle's ``offset``, its ``count`` and the size of the ``smallest`` shingle
    set that contains it.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds, starts = _unpack_runs(batch, width)
        sizes = np.full(len(hashes) + width - 1, width, np.int32)
        sizes[starts + width - 1] = count_distinct_in_windows(hashes, width)[starts]
        row = np.repeat(np.arange(len(batch)), np.diff(bounds))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": batch["start"].take(row),
                "offset": (np.arange(len(hashes)) - bounds[row]).astype(np.int32),
                "shingle": hashes.view(np.int32),
                "size": sliding_minimum(sizes, width),
            }
        )

    shingles = _map_arrow_batches(
        runs,
        explode_shingles,
        "doc_id bigint, start int, offset int, shingle int, size int",
    )
    frequencies = store(
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            F.min("size").alias("smallest"),
            expr("min(doc_id) != max(doc_id) AS shared"),
        )
        .filter("shared")
        .drop("shared"),
        "shingle-frequencies",
    )
    shared_shingles = (
        salted_lookup(shingles, frequencies, ["shingle"], "inner", "doc_id")
        .repartition(shuffle_partitions(runs), "doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(collect_list(struct("offset", "count", "smallest")).alias("shared"))
    )
    # Force a sort-merge join: the planner underestimates the size of the collected lists and would
    # broadcast too much data.
    return runs.join(shared_shingles.hint("merge"), ["doc_id", "start"])


def _prefix_filter_excerpts(
    runs: pa.RecordBatch, width: int, percent: int
) -> pa.RecordBatch:
    """Build an excerpt per shingle from the passages where it can be a match's rarest shared one."""
    hashes, bounds, starts = _unpack_runs(runs, width)
    offsets, *shingle_stats = (
        field.to_numpy() for field in runs["shared"].flatten().flatten()
    )
    shared_positions = (
        np.repeat(bounds[:-1], runs["shared"].value_lengths().to_numpy()) + offsets
    )
    counts, min_sizes = np.zeros((2, len(hashes)), np.int64)
    counts[shared_positions], min_sizes[shared_positions] = shingle_stats
    ranks = np.minimum(counts, 2**30) << 32 | hashes

    sizes = count_distinct_in_windows(hashes, width)
    n_shared = lengths_to_bounds(counts > 0)
    starts = starts[
        100 * (n_shared[starts + width] - n_shared[starts]) >= percent * sizes[starts]
    ]
    windows = starts[:, None] + np.arange(width)
    is_first = _first_occurrence_windows(hashes, width)[windows] <= starts[:, None]
    prefix_len = min(width * (100 - percent) // 100 + 1, width)
    prefix = (
        np.argsort(np.where(is_first, ranks[windows], 2**63 - 1))[:, :prefix_len]
        + starts[:, None]
    )
    set_size = sizes[starts, None]
    max_overlap = set_size - np.arange(prefix_len)
    is_key = (counts[prefix] > 0) & (100 * max_overlap >= percent * set_size)
    is_key &= (100 + percent) * max_overlap >= percent * (set_size + min_sizes[prefix])

    first = np.full(len(hashes), len(hashes))
    last = np.full(len(hashes), -1)
    passage_starts = np.repeat(starts, is_key.sum(axis=1))
    np.minimum.at(first, prefix[is_key], passage_starts)
    np.maximum.at(last, prefix[is_key], passage_starts)
    keys = np.flatnonzero(last >= 0)
    first, n_passages = first[keys], last[keys] - first[keys] + 1
    lengths = n_passages + width - 1
    positions = concat_ranges(first, lengths)
    masked = np.where(
        ranks[positions] < np.repeat(ranks[keys], lengths), BLANK, hashes[positions]
    )
    passage_sizes = sizes[concat_ranges(first, n_passages)].astype(np.int32)
    row = np.searchsorted(bounds, keys, "right") - 1
    return pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(row),
            "start": (runs["start"].to_numpy()[row] + first - bounds[row]).astype(
                np.int32
            ),
            "key": hashes[keys].view(np.int32),
            "hashes": to_binary_array(masked, lengths_to_bounds(lengths)),
            "sizes": to_binary_array(passage_sizes, lengths_to_bounds(n_passages)),
        }
    )


def _replicate_to_tile_pairs(excerpts: DataFrame) -> DataFrame:
    """Replicate each excerpt once per tile of its key; ``meeting`` identifies the tile pair."""
    tile_counts = excerpts.groupBy("key").agg(
        ceil(count("*") / TILE_SIZE).alias("n_tiles")
    )
    skewed_keys = store(tile_counts.filter("n_tiles > 2"), "crowded-keys")
    n_tiles = coalesce("n_tiles", lit(1))
    tile = pmod("excerpt", n_tiles)
    other = col("other_tile")
    return (
        salted_lookup(excerpts, skewed_keys, ["key"], "left", "excerpt")
        .withColumn("other_tile", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn(
            "meeting", xxhash64("key", least(tile, other), greatest(tile, other))
        )
        .drop("key", "n_tiles", "other_tile")
    )


def _to_padded_matrix(
    column: pa.ChunkedArray, length: int, fill_value: int
) -> np.ndarray:
    """Convert a binary column of 32-bit values to a matrix padded with ``fill_value``."""
    data, bounds = flatten_to_bytes(column)
    matrix = np.full((len(column), length), fill_value, np.int32)
    matrix[np.arange(length) < np.diff(bounds)[:, None] // matrix.itemsize] = data.view(
        np.int32
    )
    return matrix


class _BucketComparison:
    """Vectorised comparison of a bucket's excerpts, with a matrix column per shingle or passage.

    Two passages are similar if ``gain`` times their overlap is at least the sum of their ``costs``.
    """

    def __init__(self, rows: pa.Table, width: int, percent: int):
        self.width, self.gain = width, 100 + percent
        self.hashes = _to_padded_matrix(rows["hashes"], 2 * width - 1, BLANK)
        self.costs = percent * _to_padded_matrix(
            rows["sizes"], width, self.gain * width
        )
        self.least_cost = self.costs.min(axis=1)
        row = np.arange(len(rows))[:, None]
        first = _first_occurrence_windows(self.hashes.ravel(), width).reshape(
            self.hashes.shape
        )
        first = np.clip(first - row * self.hashes.shape[1], 0, width)
        self.counts_from = np.where(self.hashes == BLANK, width, first)
        self.slots = self.hashes % SLOTS
        self.occupied = np.zeros((len(rows), SLOTS + 1), bool)
        self.occupied[row, self.slots] = True
        self.slots[self.hashes == BLANK] = SLOTS

    def margins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, per pair and left passage, an upper bound on a similar right passage's cost."""
        hits = np.zeros((len(left), 2 * self.width), np.int32)
        slots = self.slots[left] + (SLOTS + 1) * right[:, None]
        np.cumsum(self.occupied.take(slots), axis=1, dtype=np.int32, out=hits[:, 1:])
        return (
            self.gain * (hits[:, self.width :] - hits[:, : self.width])
            - self.costs[left]
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, per pair and left passage, whether a right passage at any offset is similar."""
        is_equal = self.hashes[right][:, :, None] == self.hashes[left][:, None, :]
        overlap = self._members(right).transpose(0, 2, 1) @ is_equal.astype(np.float32)
        overlap = (overlap @ self._members(left)).astype(np.int32)
        return (self.gain * overlap - self.costs[right][:, :, None]).max(
            axis=1
        ) >= self.costs[left]

    def _members(self, excerpts: np.ndarray) -> np.ndarray:
        """Return an (excerpt, shingle, passage) mask of first occurrences within each passage."""
        from_first_window = 1 - np.tri(self.width + 1, self.width, -1, np.float32)
        window_started = np.tri(2 * self.width - 1, self.width, dtype=np.float32)
        return from_first_window[self.counts_from[excerpts]] * window_started


def _search_bucket(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Return, per excerpt and tile pair, the passage ranges with the same lowest ``source_id``."""
    rows = rows.sort_by([("meeting", "ascending"), ("first_doc", "ascending")])
    first_doc = rows["first_doc"].to_numpy()
    last_doc = rows["last_doc"].to_numpy()
    bounds = find_run_bounds(rows["meeting"].to_numpy())
    cursor = np.repeat(bounds[:-1], np.diff(bounds))
    stop = np.repeat(bounds[1:], np.diff(bounds))
    comparison = _BucketComparison(rows, width, percent)
    active = np.arange(len(rows))
    min_cost = comparison.least_cost
    margins = comparison.margins(active, active)
    max_margin = margins.max(axis=1)
    sources = np.full((len(rows), width), NO_SOURCE)
    batch_size = max(PRODUCTS_PER_STEP // (2 * width) ** 2, 1)
    max_candidates = 1

    while len(active := active[first_doc[cursor[active]] < last_doc[active]]):
        n_candidates = np.minimum(stop[active] - cursor[active], max_candidates)
        left = np.repeat(active, n_candidates)
        right = concat_ranges(cursor[active], n_candidates)
        is_candidate = (
            np.repeat(margins[active].max(axis=1), n_candidates) >= min_cost[right]
        )
        is_candidate &= max_margin[right] >= min_cost[left]
        is_candidate &= first_doc[right] < last_doc[left]
        left = left[is_candidate]
        right = right[is_candidate]
        pair_margins = np.minimum(comparison.margins(left, right), margins[left])
        is_candidate = pair_margins.max(axis=1) >= min_cost[right]
        left = left[is_candidate]
        right = right[is_candidate]
        for start in range(0, len(left), batch_size):
            left_batch = left[start : start + batch_size]
            right_batch = right[start : start + batch_size]
            pair, passage = np.nonzero(comparison.similar(left_batch, right_batch))
            np.minimum.at(
                sources.ravel(),
                left_batch[pair] * width + passage,
                first_doc[right_batch[pair]],
            )
            # The remaining candidates have higher ids, so these passages' sources are final.
            margins[left_batch[pair], passage] = 0
        cursor[active] += n_candidates
        active = active[
            (cursor[active] < stop[active]) & (margins[active].max(axis=1) > 0)
        ]
        max_candidates = min(
            2 * max_candidates, PAIRS_PER_STEP // (len(active) + 1) + 1
        )

    range_bounds = np.union1d(
        find_run_bounds(sources.ravel()), width * np.arange(len(rows))
    )
    has_source = sources.ravel()[range_bounds[:-1]] != NO_SOURCE
    row, start = np.divmod(range_bounds[:-1][has_source], width)
    return pa.table(
        {
            "excerpt": rows["excerpt"].take(row),
            "source_id": sources[row, start],
            "first": start.astype(np.int32),
            "beyond": (start + np.diff(range_bounds)[has_source]).astype(np.int32),
        }
    )
