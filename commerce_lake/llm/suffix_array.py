"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

import math

import numpy as np


def suffix_array(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` symbols.

    Symbols must be positive. The difference cover samples two thirds of the suffixes: those that
    start at 1 or 2 modulo 3. Their leading triples are ranked, and recursively sorting the shorter
    string of ranks sorts the sample. Every other suffix is one or two symbols away from a sampled
    one, which is enough to merge it in.
    """
    length = len(symbols)
    text = np.concatenate([symbols, np.zeros(5, np.int64)])
    # The mod-1 class extends past the end, so a lowest-ranked sentinel separates it from mod-2.
    sample = np.concatenate([np.arange(1, length + 3, 3), np.arange(2, length, 3)])
    pairs = _combine_keys(text[:-1], text[1:])
    if pairs.max() >= 2**31:
        pairs = _dense_ranks(pairs)[0]

    triple_ranks, order = _dense_ranks(_combine_keys(pairs[sample], text[sample + 2]))
    if depth > 3 and triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks, depth / 3)
    sample = sample[order[1:]]

    ranks = np.zeros(length + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    symbol_keys = _combine_keys(text[:length], ranks[1:-1])
    pair_keys = _combine_keys(pairs[:length], ranks[2:])
    unsampled = 3 * _sort_with_indices(symbol_keys[::3])[1]
    is_mod1 = sample % 3 == 1
    positions = np.searchsorted(
        symbol_keys[sample.compress(is_mod1)], symbol_keys[unsampled]
    )
    positions += np.searchsorted(
        pair_keys[sample.compress(~is_mod1)], pair_keys[unsampled]
    )

    # The two comparisons can disagree for suffixes that tie on their first ``depth`` symbols.
    positions = np.maximum.accumulate(positions) + np.arange(len(unsampled))
    merged = np.empty(length, np.int64)
    is_sampled = np.ones(length, bool)
    merged[positions], is_sampled[positions] = unsampled, False
    merged[np.flatnonzero(is_sampled)] = sample
    return merged


def _combine_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode each ``(major, minor)`` pair as one integer, preserving lexicographic order."""
    return major * (minor.max(initial=0) + 1) + minor


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Key and index are packed into one integer when they fit, which sorts much faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 1-based dense rank and the indices that sort the keys."""
    sorted_keys, order = _sort_with_indices(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    return ranks, order
