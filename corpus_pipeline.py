"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the ``documents`` and ``benchmark`` tables. All stages
except the last preserve their input columns, regardless of name.

Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id``, treats null text as
empty, and returns no rows for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.llm.byte_pairs import read_vocabulary
from commerce_lake.llm.credentials import redact_secrets
from commerce_lake.llm.decontamination import decontaminate
from commerce_lake.llm.near_duplicates import drop_near_duplicates
from commerce_lake.llm.quality import filter_by_quality
from commerce_lake.llm.queries import read_table, round_trip
from commerce_lake.llm.workspace import store

NEAR_DUPLICATE_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected documents. None are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return round_trip(docs, read_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
