"""Test quality scoring.

Counts are checked against plain Python, the label model against known parameters, and
predictions against ground-truth labels.
"""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from commerce_lake.llm import queries
from commerce_lake.llm.quality import ABSTAIN, BAD, GOOD, fit_label_model, score_quality
from commerce_lake.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
    words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    )


def test_base_counts_match_python_reference(spark, sample_rows):
    texts = [
        "a " * 8,
        "a " * 9,
        "one\none\r\none\n\n \n\n \none <#>",
        " ".join(words(1, 15) + words(2, 70) + words(1, 15)),
        " ".join(words(1, 15) + words(2, 69) + words(1, 15)),
        generate_text(3, 40_000) + " " + generate_text(3, 500),
    ]
    rows = [*EDGE_CASE_ROWS, *sample_rows, *enumerate(texts, 1000)]
    actual = collect_by_id(score_quality(corpus(spark, rows)), *BASE_COLUMNS, "kept")
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: base_counts(text) for doc_id, text in expected_texts_by_id(rows).items()
    }
    assert not any(
        base_failed and is_kept for *_, base_failed, is_kept in actual.values()
    )


def test_accuracies_are_learned_without_labels(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.85, 0.75, 0.55]

    def sample_votes():
        true_label, wrong_label = (GOOD, BAD) if rng.random() < 0.7 else (BAD, GOOD)
        votes = [
            true_label if rng.random() < accuracy else wrong_label
            for accuracy in accuracies
        ]
        return [ABSTAIN if rng.random() < 0.2 else vote for vote in votes]

    votes_df = literal_table(
        spark, [(sample_votes(),) for _ in range(20_000)], "votes array<int>"
    )
    model = fit_label_model(votes_df, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.share_good == pytest.approx(0.7, abs=0.02)


def test_clean_corpus_is_kept_when_one_rule_votes_bad(spark):
    rows = [(seed, generate_text(seed, 150)) for seed in range(1, 60)]
    rows.append((0, generate_text(0, 300).replace(".", "")))
    actual = collect_by_id(score_quality(corpus(spark, rows)), "votes", "kept")
    assert BAD in actual[0][0]
    assert all(is_kept for _, is_kept in actual.values())


def test_predictions_match_held_out_labels(spark, medium_shop):
    labels = queries.read_table(spark, medium_shop, "labels")
    predictions = queries.quality_verdicts(spark, medium_shop)
    labelled = predictions.filter("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(labelled.groupBy("quality").agg(expr("avg(int(kept))")).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    assert score_quality(corpus(spark, [])).isEmpty()
