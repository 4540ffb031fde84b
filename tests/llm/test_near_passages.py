"""Test compact windows against a recursive Cartesian tree, and passages against brute force."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from commerce_lake.llm.near_passages import (
    find_compact_windows,
    find_near_duplicate_passages,
    remove_near_duplicate_passages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    words,
)


def tree_nodes(values, start, end, width):
    if end - start < width:
        return []
    root = min(range(start, end), key=values.__getitem__)
    left = tree_nodes(values, start, root, width)
    right = tree_nodes(values, root + 1, end, width)
    return [*left, (root, start, end), *right]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=40), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_windows_match_cartesian_tree_nodes_meeting_min_width(documents, width):
    values = sum(documents, [])
    bounds = np.cumsum([0, *map(len, documents)])
    actual = find_compact_windows(
        np.array(values, np.uint64) << np.uint64(32), bounds, width
    )
    expected = [
        node
        for start, end in zip(bounds, bounds[1:], strict=False)
        for node in tree_nodes(values, start, end, width)
    ]
    assert list(zip(*actual, strict=True)) == expected


def repeated_words(rows, percent):
    """Return each document's word positions covered by a near-duplicate 50-word passage.

    A passage is a near duplicate if its Jaccard similarity to a passage in an earlier document
    is at least ``percent`` percent.
    """
    seen, repeated = [], {}
    for doc_id, text in expected_texts_by_id(rows).items():
        tokens = text.encode().lower().split()
        shingles = list(zip(*(tokens[shift:] for shift in range(5)), strict=False))
        passages = [
            frozenset(shingles[start : start + 46]) for start in range(len(tokens) - 49)
        ]
        candidates = {other for other in seen if not other.isdisjoint(shingles)}
        repeated[doc_id] = {
            pos
            for start, passage in enumerate(passages)
            if any(
                100 * len(passage & x) >= percent * len(passage | x) for x in candidates
            )
            for pos in range(start, start + 50)
        }
        seen += passages
    return repeated


def test_passages_match_brute_force(spark):
    passage = words(1, 120)
    texts = [
        words(2, 30) + passage + words(3, 30),
        words(4, 11) + passage + words(5, 7),
        words(6, 20) + passage[:30] + ["changed"] + passage[31:60] + words(7, 20),
        passage[:70] + ["inserted"] + passage[70:],
        words(8, 30) + passage[:40] + words(9, 30),
        words(10, 60) * 2,
        ["again"] * 90,
        ["AGAIN"] * 55,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts))]
    actual = collect_by_id(
        remove_near_duplicate_passages(corpus(spark, rows)), "spans", "kept"
    )
    expected = repeated_words(rows, 80)
    assert [bool(expected[doc_id]) for doc_id in range(8)] == [0, 1, 1, 1, 0, 0, 0, 1]
    assert actual.keys() == expected.keys()
    for doc_id, (spans, kept_text) in actual.items():
        assert {
            pos for start, end, _ in spans for pos in range(start, end)
        } == expected[doc_id]
        text = expected_texts_by_id(rows)[doc_id]
        kept_words = [
            x
            for i, x in enumerate(re.findall(r"\S+ ?", text))
            if i not in expected[doc_id]
        ]
        assert kept_text == ("".join(kept_words) if spans else text)
    assert actual[1][0][0].source_id == 0


def test_finds_exact_duplicates_despite_spurious_matches_and_many_copies(
    spark, many_partitions
):
    passage = words(11, 50)
    long_text = words(12, 40_000)
    distractors = [
        words(20 + pos, 60) + passage[pos : pos + 10] + words(90 + pos, 60)
        for pos in range(0, 45, 5)
    ]
    texts_with_passage = [
        words(200 + prefix_len, prefix_len) + passage for prefix_len in range(60)
    ]
    texts = [
        *distractors,
        *texts_with_passage,
        long_text,
        words(13, 5) + long_text[:39_000],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    actual = collect_by_id(
        find_near_duplicate_passages(corpus(spark, rows)), "start", "end", "source_id"
    )
    original_id = len(distractors)
    assert actual.keys() == {*range(original_id + 1, original_id + 60), len(texts) - 1}
    for prefix_len in range(1, 60):
        start, end, source_id = actual[original_id + prefix_len]
        assert (start <= prefix_len, end, source_id) == (
            True,
            prefix_len + 50,
            original_id,
        )
    # The passage that starts with the five prepended words still shares 41 of 51 shingles.
    assert actual[len(texts) - 1] == (0, 39_005, len(texts) - 2)


def removed_words(spark, rows):
    spans_by_id = collect_by_id(
        remove_near_duplicate_passages(corpus(spark, rows)), "spans"
    )
    return {
        doc_id: {pos for start, end, _ in spans for pos in range(start, end)}
        for doc_id, spans in spans_by_id.items()
    }


def test_finds_near_duplicates_despite_spurious_matches(spark):
    """Every source shingle occurs in an earlier document, so no source window is the earliest."""
    passage = words(14, 60)
    distractors = [[f"filler{i}"] * 50 + passage[i // 2 :][:5] for i in range(112)]
    texts = [*distractors, passage, passage[:30] + ["changed"] + passage[31:]]
    rows = list(enumerate(map(" ".join, texts)))
    expected = repeated_words(rows, 80)
    assert [doc_id for doc_id, positions in expected.items() if positions] == [
        len(texts) - 1
    ]
    assert removed_words(spark, rows) == expected


def test_finds_chained_near_duplicates_that_diverge_from_original(spark):
    texts = []
    for seed in range(15, 21):
        texts.append(words(seed, 50))
        for pos in (10, 24, 38):
            texts.append(texts[-1][:pos] + [f"change{seed}"] + texts[-1][pos + 1 :])
    rows = list(enumerate(map(" ".join, texts)))
    expected = repeated_words(rows, 80)
    assert [len(positions) for positions in expected.values()] == [0, 50, 50, 50] * 6
    assert removed_words(spark, rows) == expected


def test_compares_each_template_variant_with_all_earlier_variants(spark):
    # Synthetic 60-word boilerplate with three fields of 30 possible values each.
    rng, template = random.Random(0), words(21, 60)
    texts = [
        [
            f"{x}{rng.randrange(30)}" if pos in (15, 30, 45) else x
            for pos, x in enumerate(template)
        ]
        for _ in range(400)
    ]
    # Same logic as ``repeated_words``, but much faster because each shingle set is a bitmask.
    shingle_bits, seen, expected = {}, set(), {}
    for doc_id, text in enumerate(texts):
        masks = [
            shingle_bits.setdefault(tuple(text[i : i + 5]), 1 << len(shingle_bits))
            for i in range(56)
        ]
        passages = [sum(masks[start : start + 46]) for start in range(11)]
        expected[doc_id] = {
            pos
            for start, passage in enumerate(passages)
            if any((passage & other).bit_count() >= 41 for other in seen)
            for pos in range(start, start + 50)
        }
        seen.update(passages)
    assert removed_words(spark, list(enumerate(map(" ".join, texts)))) == expected


def test_passage_can_extend_before_start_of_source(spark):
    source = words(12, 100)
    rows = list(enumerate(map(" ".join, [source, words(13, 5) + source[:90]])))
    assert (
        removed_words(spark, rows)
        == repeated_words(rows, 80)
        == {0: set(), 1: set(range(95))}
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicate_passages(corpus(spark, [])).isEmpty()
