"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

from commerce_lake.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    words,
)


def brute_force_groups(rows):
    shingles = {}
    for doc_id, text in expected_texts_by_id(rows).items():
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            b" ".join(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 85 * (len(left) + len(right) - overlap):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }


def collect_duplicate_groups(spark, rows):
    return collect_by_id(
        find_near_duplicate_groups(corpus(spark, rows)),
        "n_shingles",
        "component_id",
        "kept",
    )


def test_groups_match_brute_force(spark, sample_rows):
    base, long_text = words(1, 400), words(2, 40_000)
    texts = [
        base[:24],
        base[:21],
        base[300:323],
        base[300:320],
        *(base[100 + 6 * step : 200 + 6 * step] for step in range(12, -1, -1)),
        ["Two", "WORDS"],
        ["two\n\twords "],
        ["É"],
        ["é"],
        ["again"] * 9,
        ["again"] * 5,
        long_text,
        long_text[:36_000] + words(3, 100),
        long_text[:20_000] + words(4, 20_000),
    ]
    rows = [*EDGE_CASE_ROWS, *sample_rows, *enumerate(map(" ".join, texts), 1000)]
    actual = collect_duplicate_groups(spark, rows)
    assert actual == brute_force_groups(rows)
    assert [actual[doc_id][1] for doc_id in (1001, 1003, 1016)] == [1000, 1003, 1004]


def test_finds_duplicate_pairs_in_buckets_skewed_by_template(spark, many_partitions):
    rng, template = random.Random(5), words(5, 200)
    texts = [template + words(100 + i, 24) for i in range(60)]
    texts += [
        text[: rng.randint(205, 208)] + words(300 + i, 17)
        for i, text in enumerate(texts)
    ]
    rows = list(enumerate(map(" ".join, texts + texts[:1] * 80)))
    expected = brute_force_groups(rows)
    assert 1 < sum(is_kept for *_, is_kept in expected.values()) < 120
    assert collect_duplicate_groups(spark, rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == {}
