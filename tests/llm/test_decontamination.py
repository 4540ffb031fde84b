"""Test bit-parallel edit distance and contamination search against a dynamic programming reference."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from commerce_lake.llm.decontamination import (
    decontaminate,
    find_contamination,
    min_substring_edit_distance,
)
from commerce_lake.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, words):
    row = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=80))
def test_bit_parallel_edit_distance_matches_reference(pattern, words):
    assert min_substring_edit_distance(pattern, words) == reference_edit_distance(
        pattern, words
    )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_finds_all_matches_within_edit_distance_threshold(spark, block_bytes):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=length) for length in range(4, 22)]
    texts = [rng.choices("abcd", k=30) for _ in range(20)]
    for item in items * 3:
        mutated = list(item)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randint(0, len(mutated))
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abx", k=rng.randint(0, 1)
            )
        texts.append(rng.choices("xy", k=rng.randint(0, 3)) + mutated)
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= len(item) // 5
    }
    docs = corpus(spark, list(enumerate(map(" ".join, texts))))
    benchmark = literal_table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    matches = find_contamination(docs, benchmark, block_bytes=block_bytes)
    assert sorted(map(tuple, matches.collect())) == sorted(expected)


def test_drops_only_contaminated_documents_ignoring_case_and_punctuation(spark):
    item = generate_text(1, 30)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, " ?! "),
        (None, "天地玄黃宇宙洪荒日月"),
    ]
    contaminated_rows = [
        (1, generate_text(2, 40_000) + " " + item),
        (2, re.sub(r"\W+", "!!\n", item.upper())),
        (3, "前文天地玄黃宇宙洪水日月後文"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (4, generate_text(3, 500)),
        (5, item[: len(item) // 2]),
    ]
    docs = corpus(spark, contaminated_rows + clean_rows)
    result = decontaminate(docs, literal_table(spark, items, ITEM_SCHEMA))
    assert result.columns == docs.columns
    assert (
        collect_by_id(result, "text").keys() == expected_texts_by_id(clean_rows).keys()
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert decontaminate(
        corpus(spark, []), literal_table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        decontaminate(
            corpus(spark, [(1, "a")]), literal_table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
