"""Test chunked BPE encoding against tiktoken on unchunked text, and round-trip decoding."""

import random

import pytest
import tiktoken
from pyspark.errors import SparkRuntimeException

from commerce_lake.llm.byte_pairs import decode, encode, read_vocabulary
from commerce_lake.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "l",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "é",
    "😀",
    "漢",
    "7",
    "!",
    "word",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.mark.parametrize("sizes", [(), (48, 32), (10, 0)])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, sample_rows, vocabulary, sizes
):
    rng = random.Random(1)
    texts = [
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=300)) for _ in range(60)),
        generate_text(1, 15_000),
        "a" * 70_000 + " then " + " " * 500 + "7" * 500,
        "<|endoftext|>",
    ]
    rows = [*EDGE_CASE_ROWS, *sample_rows[:20], *enumerate(texts, 1000)]
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    result = decode(encode(corpus(spark, rows), vocabulary, *sizes), vocabulary)
    assert collect_by_id(result, "token_ids", "decoded") == {
        doc_id: (reference_encoder.encode_ordinary(text), text.encode())
        for doc_id, text in expected_texts_by_id(rows).items()
    }


def test_decode_treats_null_as_empty_and_raises_on_unknown_ids(spark, vocabulary):
    schema = "doc_id bigint, token_ids array<int>"
    null_or_empty_docs = literal_table(spark, [(1, None), (2, [])], schema)
    assert collect_by_id(decode(null_or_empty_docs, vocabulary), "decoded") == {
        1: b"",
        2: b"",
    }
    with pytest.raises(SparkRuntimeException, match="not in the vocabulary"):
        decode(literal_table(spark, [(1, [10**6])], schema), vocabulary).collect()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(corpus(spark, []), vocabulary), vocabulary).collect() == []
