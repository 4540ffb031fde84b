"""Test each stage on a corpus with injected defects, and the built-in queries' output columns."""

import hashlib

import pytest

import corpus_pipeline
from commerce_lake.llm import queries
from commerce_lake.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
)

BENCHMARK_ITEM = generate_text(99, 30)
# Dummy token for testing, not a real credential.
SECRET = "token=made-up-value"
CLEAN_ROWS = [(seed, generate_text(seed, 200)) for seed in range(1, 30)] + [
    (30, generate_text(30, 20_000))
]
INJECTED_ROWS = [
    (100, generate_text(100, 200).replace(" ", "### ")),
    (101, CLEAN_ROWS[0][1]),
    (102, CLEAN_ROWS[1][1] + " one more"),
    (103, f"{generate_text(103, 100)} {BENCHMARK_ITEM}"),
    (104, f"{generate_text(104, 100)} {SECRET}"),
]
ROWS = EDGE_CASE_ROWS + CLEAN_ROWS + INJECTED_ROWS


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    items = literal_table(spark, [(7, BENCHMARK_ITEM)], "item_id bigint, text string")
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_tokenizes_clean_documents_and_drops_or_redacts_injected_ones(spark, data_dir):
    expected_texts = dict(CLEAN_ROWS) | {
        104: INJECTED_ROWS[-1][1].replace(SECRET, "[REDACTED]")
    }
    assert collect_by_id(corpus_pipeline.run(spark, data_dir), "decoded_sha256") == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_case_and_empty_input(spark, data_dir, name, rows):
    docs = corpus(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert name == "byte_level_bpe" or result.dtypes == docs.dtypes
    expected = [] if name == "quality_rules" else list(expected_texts_by_id(rows))
    assert sorted(row.doc_id for row in result.collect()) == expected


def test_secret_scan_lists_and_hashes_spans(spark, data_dir):
    actual = collect_by_id(
        queries.secret_scan(spark, data_dir), "n_assign", "spans", "base_sha256"
    )
    end = len(INJECTED_ROWS[-1][1])
    for doc_id, spans in {104: f"assign:{end - len(SECRET)}:{end}", -7: ""}.items():
        assert actual[doc_id] == (
            bool(spans),
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )


def test_leak_report_identifies_benchmark_item(spark, data_dir):
    actual = collect_by_id(
        queries.benchmark_leaks(spark, data_dir), "contaminated", "matches"
    )
    assert actual == dict.fromkeys(expected_texts_by_id(ROWS), (False, "")) | {
        103: (True, "7:0")
    }
