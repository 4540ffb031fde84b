"""Word shingle hashing. Words are split on ASCII whitespace, and A-Z is lowercased."""

import numpy as np

from commerce_lake.llm.blocks import (
    GOLDEN_RATIO,
    TextBlock,
    lengths_to_bounds,
    sliding_uint64,
    mix64,
    concat_ranges,
)

SHINGLE_WORDS = 5


def shingle_hashes(
    block: TextBlock, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in text order, and each document's bounds in them.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, word_bounds = _word_hashes(block)
    n_words = np.diff(word_bounds)
    starts = lengths_to_bounds(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes

    combined = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO
        combined += padded[offset : offset + len(combined)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return mix64(combined[concat_ranges(starts[:-1], n_shingles)]), lengths_to_bounds(
        n_shingles
    )


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    data = block.data
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[block.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # A word's hash is the sum of its 8-byte chunk hashes, each mixed with its offset from the end.
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(starts), n_chunks)
    remaining_bytes = (np.repeat(lengths, n_chunks) - chunk_offsets).view(np.uint64)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    lowercased = data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    chunks = sliding_uint64(lowercased)[np.repeat(starts, n_chunks) + chunk_offsets]
    chunks &= ~np.uint64(0) >> 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_RATIO), out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_bounds(n_chunks)]), np.searchsorted(
        starts, block.bounds
    )
