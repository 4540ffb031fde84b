"""Test code lengths against a byte-by-byte PPM reference, and predictions on held-out data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from commerce_lake.llm import queries
from commerce_lake.llm.corpus import select_texts
from commerce_lake.llm.language import (
    code_lengths,
    identify_language,
    train_language_model,
)
from commerce_lake.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
)

LABELLED = [
    (1, generate_text(1, 300), "one"),
    (2, generate_text(2, 40), "one"),
    (3, "abracadabra, abraca! " * 3, "two"),
    (4, "z", "two"),
    (5, None, "two"),
    (6, "", "empty"),
    (7, "no language", None),
]
SCHEMA = "doc_id bigint, text string, lang string"


def ppm_bits(examples, text):
    def get_context_byte_pairs(text):
        data = b"\xff" * 3 + text.encode()
        return [(data[pos - 3 : pos], data[pos]) for pos in range(3, len(data))]

    context_counts, bits = defaultdict(Counter), 0
    for context, byte in (
        pair for example in examples for pair in get_context_byte_pairs(example)
    ):
        for backoff in range(4):
            context_counts[context[backoff:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(4):
            counts = {
                x: n
                for x, n in context_counts[context[backoff:]].items()
                if x not in excluded
            }
            if counts:
                weight = counts.get(byte, len(counts))
                bits -= math.log2(weight / (sum(counts.values()) + len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(literal_table(spark, LABELLED + LABELLED[:1], SCHEMA))


@pytest.mark.parametrize("max_counts", [10**6, 900])
def test_single_and_multi_pass_code_lengths_match_reference(spark, model, max_counts):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(3, 100)),
        (2, "abracadabra zab"),
        (3, "z"),
    ]
    actual = code_lengths(
        select_texts(corpus(spark, rows)), model, max_counts
    ).collect()
    assert {(doc_id, lang): bits for doc_id, lang, bits in actual} == {
        (doc_id, lang): pytest.approx(
            ppm_bits([x for _, x, label in LABELLED if x and label == lang], text)
        )
        for doc_id, text in expected_texts_by_id(rows).items()
        for lang in ("one", "two")
    }


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 34!"),
        (2, "abracadabra " * 500 + generate_text(4, 40_000)),
    ]
    actual = collect_by_id(
        identify_language(corpus(spark, rows), model), "lang_pred", "score"
    )
    assert actual.keys() == expected_texts_by_id(rows).keys()
    undetermined = {doc_id for doc_id, result in actual.items() if result == ("und", 0)}
    assert undetermined == {-(2**63), -7, -6, 1, 2**63 - 1}
    assert actual[2] == ("one", 1)


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        literal_table(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    predictions = identify_language(corpus(spark, [(1, "some")]), tied_model)
    assert collect_by_id(predictions, "lang_pred", "score") == {1: ("a", 0.5)}


def test_handles_empty_corpus_and_empty_training_set(spark, model):
    assert identify_language(corpus(spark, []), model).isEmpty()
    untrained = train_language_model(literal_table(spark, [], SCHEMA))
    assert collect_by_id(
        identify_language(corpus(spark, [(1, "a")]), untrained), "lang_pred"
    ) == {1: "und"}


def test_predicts_language_of_held_out_documents(spark, medium_shop):
    ground_truth = queries.read_table(spark, medium_shop, "documents")
    predictions = queries.document_languages(spark, medium_shop)
    held_out = predictions.filter("held_out").join(ground_truth, "doc_id")
    assert held_out.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.97
