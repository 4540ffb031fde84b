"""Test the exact passage similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from commerce_lake.llm import passage_join
from commerce_lake.llm.workspace import store


@pytest.mark.parametrize(("width", "percent", "n_values"), [(12, 80, 400), (9, 60, 14)])
def test_finds_lowest_source_id_for_each_passage(
    spark, monkeypatch, width, percent, n_values
):
    """Use synthetic hash sequences with insertions, deletions and substitutions.

    A small ``n_values`` also produces duplicate hashes within a passage.
    """
    monkeypatch.setattr(passage_join, "TILE_SIZE", 4)
    rng = random.Random(width)
    texts = [[rng.randrange(1, n_values) for _ in range(30)]]
    for _ in range(80):
        text, pos = list(rng.choice(texts)), rng.randrange(30)
        text[pos : pos + rng.randrange(4)] = rng.choices(
            range(1, n_values), k=rng.randrange(4)
        )
        texts.append(text)
    passages = [
        (doc_id, start, set(text[start : start + width]))
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    expected = {
        (doc_id, start): source_id
        for doc_id, start, passage in passages
        for source_id, _, source in reversed(passages)
        if source_id < doc_id
        and 100 * len(passage & source) >= percent * len(passage | source)
    }

    rows = [
        (doc_id, 0, np.array(text, np.uint32).tobytes())
        for doc_id, text in enumerate(texts)
    ]
    runs = store(
        spark.createDataFrame(rows, "doc_id bigint, start int, hashes binary"), "runs"
    )
    matches = passage_join.find_earliest_sources(runs, width, percent).sort(
        "source_id", ascending=False
    )
    actual = {
        (x.doc_id, pos): x.source_id
        for x in matches.collect()
        for pos in range(x.start, x.end)
    }
    assert actual == expected
