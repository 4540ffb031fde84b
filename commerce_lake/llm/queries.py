"""Queries that run the corpus operators with default settings and return row-level reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from commerce_lake.llm import (
    byte_pairs,
    credentials,
    decontamination,
    exact_repeats,
    language,
    near_duplicates,
    near_passages,
    quality,
    sharding,
    warc,
)
from commerce_lake.llm.corpus import select_texts
from commerce_lake.llm.intervals import covered_length, attach_spans
from commerce_lake.settings import SNAPSHOT_TIME
from commerce_lake.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields by colons and structs by commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``; count and hash the strong matches."""
    docs = read_table(spark, data_dir, "documents")
    kinds = lit([kind.name for kind in credentials.PART_KINDS])
    rank = array_position(kinds, col("kind"))
    secrets = credentials.find_secrets(docs).withColumn("rank", rank)
    doc_spans = attach_spans(
        select_texts(docs).select("doc_id"),
        secrets,
        "start",
        "rank",
        "end",
        "kind",
        "weak",
        "linked",
    )
    strong_spans = F.filter("spans", lambda span: ~span["weak"])
    conditions = {
        kind.name: f"span.kind = '{kind.name}'" for kind in credentials.STRONG_KINDS
    }
    *strong_counts, n_linked = (
        expr(f"bigint(size(filter(spans, span -> {condition}))) AS n_{name}")
        for name, condition in (conditions | {"linked": "span.linked"}).items()
    )
    return doc_spans.select(
        "doc_id",
        *strong_counts,
        sha2(_format_spans(strong_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
        n_linked,
    )


def round_trip(docs: DataFrame, vocabulary: byte_pairs.Vocabulary) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text."""
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the default vocabulary, and report the digests."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, byte_pairs.read_vocabulary()).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word spans that nearly duplicate an earlier document, as ``start:end:source_id``."""
    docs = read_table(spark, data_dir, "documents")
    return near_passages.remove_near_duplicate_passages(docs).select(
        "doc_id",
        covered_length("spans").alias("n_removed_words"),
        size("spans").cast("bigint").alias("n_spans"),
        _format_spans("spans", "start", "end", "source_id").alias("spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that exactly duplicate an earlier document, and hash the rest."""
    return exact_repeats.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        covered_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.round("score", 9).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, its probability of being good and whether it is kept."""
    return quality.score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("p_good", 6).alias("p_good"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read them back and report each shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(docs, new_scratch_path(spark, "shards"))
    shard_sizes = sharded.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    assignments = sharded.select("row.doc_id", "shard", "depth", "n_bytes")
    return assignments.join(shard_sizes, "shard").select(
        *assignments.columns, "shard_bytes"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read them back and report each record."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), warc_dir, captured_at=SNAPSHOT_TIME
    )
    return warc.payload_index(warc.read_warc(spark, warc_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item_id:distance``."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return attach_spans(
        select_texts(docs).select("doc_id"), matches, "item_id", "distance"
    ).select(
        "doc_id",
        (size("spans") > 0).alias("contaminated"),
        size("spans").cast("bigint").alias("n_items"),
        _format_spans("spans", "item_id", "distance").alias("matches"),
    )
