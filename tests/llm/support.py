"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.sources.literals import literal_table

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa é ñe ßo".split()
FUNCTION_WORDS = "the of and to in is".split()

# Passthrough columns whose names deliberately collide with columns that the operators create.
CLASHING_COLUMNS = (
    "start",
    "end",
    "spans",
    "row",
    "count",
    "kept",
    "shard",
    "hash",
    "key",
    "data",
)
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c "),
    (-5, "a\x00b c d 😀😀 é \x1c 漢字"),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-3, "one id, a lesser text"),
    (-3, "one id, the greater text"),
    (None, "a row without an id"),
    (2**63 - 1, "?"),
]


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    """Generate random text with function words, sentence endings and line breaks."""
    rng = random.Random(-seed)
    tokens = (
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else x
        for x in words(seed, word_count)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in tokens
    ).strip()


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` plus ``CLASHING_COLUMNS``, in up to three partitions."""
    df = literal_table(spark, rows, "doc_id bigint, text string")
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CLASHING_COLUMNS)
    ).coalesce(3)


def expected_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text (null as empty), sorted by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
