"""Test the suffix array against plain sorting, and repeat removal against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commerce_lake.llm.exact_repeats import remove_repeats, find_repeated_spans
from commerce_lake.llm.suffix_array import suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5), st.integers(1, 200))
def test_suffixes_are_sorted_up_to_depth(pattern, copies, depth):
    text = pattern * copies
    order = suffix_array(np.array(text, np.int64), depth).tolist()
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)


def expected_removed_bytes(rows, min_bytes):
    seen, removed = set(), {}
    for doc_id, text in expected_texts_by_id(rows).items():
        data = text.encode()
        substrings = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        removed[doc_id] = np.zeros(len(data), bool)
        for start, substring in enumerate(substrings):
            if substring in seen:
                removed[doc_id][start : start + min_bytes] = True
        seen.update(substrings)
    return removed


def test_kept_bytes_match_brute_force(spark, sample_rows):
    shared = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCD"
    long_text = generate_text(1, 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        *sample_rows[:80],
        (1000, f"<{shared}>"),
        (1001, f"({shared})"),
        (1002, f"[{shared[:49]}]"),
        (1003, shared[:25]),
        (1004, shared[25:]),
        (1005, "x" * 49 + "é"),
        (1006, "x" * 49 + "è"),
        (1007, "ab" * 500),
        (1008, "ba" * 40),
        (1009, long_text),
        (1010, long_text[1000:150_000] + " changed " + long_text[150_000:]),
    ]
    texts = expected_texts_by_id(rows)
    expected = {
        doc_id: np.frombuffer(texts[doc_id].encode(), np.uint8)[~removed].tobytes()
        for doc_id, removed in expected_removed_bytes(rows, 50).items()
    }
    actual = collect_by_id(remove_repeats(corpus(spark, rows)), "kept")
    assert actual == expected
    assert (actual[1001], actual[1006], actual[1008]) == (b"()", b"\xa8", b"")


def test_frequent_passage_is_split_across_shards(spark, many_partitions):
    common = generate_text(2, 20)
    rows = [
        (i, f"{generate_text(i % 7, 5)} {common} {generate_text(100 + i % 11, 5)} {i}")
        for i in range(150)
    ]
    actual = {doc_id: np.zeros(len(text.encode()), bool) for doc_id, text in rows}
    for doc_id, start, end in find_repeated_spans(
        corpus(spark, rows[::-1]), 20, 256
    ).collect():
        assert not actual[doc_id][max(start - 1, 0) : end + 1].any()
        actual[doc_id][start:end] = True
    for doc_id, removed in expected_removed_bytes(rows, 20).items():
        assert (actual[doc_id] == removed).all()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()


def test_rejects_min_bytes_below_limit(spark):
    with pytest.raises(ValueError, match="at least 8"):
        find_repeated_spans(corpus(spark, []), min_bytes=7)
