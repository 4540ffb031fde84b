"""Convert Arrow text batches to flat NumPy arrays for vectorized processing across documents."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CACHE_BLOCK_BYTES = 2**18
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TextBlock(NamedTuple):
    """Concatenated whole texts. The text of ``doc_ids[i]`` is ``data[bounds[i]:bounds[i + 1]]``."""

    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = CACHE_BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield ``doc_id, text`` blocks of up to ``block_bytes``; a longer text gets its own block."""
    for batch in batches:
        doc_ids, (data, bounds) = batch["doc_id"].to_numpy(), flatten_to_bytes(
            batch["text"]
        )
        start = 0
        while start < len(doc_ids):
            stop = max(
                np.searchsorted(bounds, bounds[start] + block_bytes, "right") - 1,
                start + 1,
            )
            offsets = bounds[start : stop + 1]
            yield TextBlock(
                doc_ids[start:stop],
                data[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
            start = stop


def flatten_to_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element i holds ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers, each giving a pseudorandom permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO) | np.uint64(1)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
