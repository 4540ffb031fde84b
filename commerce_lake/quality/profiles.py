"""Column-level profiling of the source data."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    floor,
    inline,
    isnull,
    length,
    lit,
    median,
    percentile,
    substring_index,
    trim,
    when,
)

from commerce_lake.functions.aggregates import top_label_by_score
from commerce_lake.functions.dates import day_of, seconds_between
from commerce_lake.functions.money import zero_if_null, percent
from commerce_lake.functions.parsing import is_number, parse_integer, parse_timestamp
from commerce_lake.functions.text import null_if_missing
from commerce_lake.operators.keys import union_by_name
from commerce_lake.schemas import DATASETS
from commerce_lake.sources.literals import literal_table

VALUES_PER_TASK = 10**6


def _value_counts(string_df: DataFrame) -> DataFrame:
    """Compute the ``count`` of each ``value`` per ``column_name``, keeping task size bounded.

    Each Arrow batch is pre-aggregated on its own, which collapses frequent values without keeping
    rare ones in memory. The number of tasks merging the partial counts scales with the input size.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                values, counts = column.value_counts().flatten()
                names = pa.repeat(pa.scalar(name, values.type), len(values))
                yield pa.record_batch(
                    {"column_name": names, "value": values, "count": counts}
                )

    min_partitions = math.ceil(
        string_df.count() * len(string_df.columns) / VALUES_PER_TASK
    )
    num_partitions = max(
        min_partitions, string_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        string_df.mapInArrow(
            count_per_batch, "column_name string, value string, count bigint"
        )
        .repartition(num_partitions, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("count"))
    )


def column_profiles(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Profile each bronze column: missing and distinct counts, max length and most frequent value."""
    columns = list(DATASETS[dataset])
    string_df = raw_df.select(
        *(null_if_missing(col(c).cast("string")).alias(c) for c in columns)
    )
    column_names_df = literal_table(
        raw_df.sparkSession, zip(columns), "column_name string"
    )
    is_missing = col("value").isNull()
    count = col("count")
    profiles = (
        union_by_name([_value_counts(string_df), column_names_df])
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum(count)).alias("nb_rows"),
            zero_if_null(F.sum(when(is_missing, count))).alias("nb_missing"),
            F.count("value").alias("nb_distinct"),
            F.max(length("value")).alias("max_length"),
            top_label_by_score("value", "count").alias("top_value"),
            zero_if_null(F.max(when(~is_missing, count))).alias("top_count"),
        )
    )
    return profiles.select(lit(dataset).alias("table_name"), "*")


def inferred_types(parsed_lines: DataFrame, file_column: str) -> DataFrame:
    """Infer the narrowest type per file and column, and flag whether it is the expected type."""
    column_names = lit(None)
    for dataset, fields in DATASETS.items():
        column_names = when(col("dataset") == dataset, lit(list(fields))).otherwise(
            column_names
        )
    values = (
        parsed_lines.filter(col("fields").isNotNull())
        .select(
            "dataset",
            file_column,
            inline(arrays_zip(column_names, "fields")).alias("column_name", "text"),
        )
        .withColumn("value", trim(null_if_missing(col("text"))))
    )
    counts = values.groupBy("dataset", file_column, "column_name").agg(
        F.count("value").alias("nb_values"),
        F.count(parse_integer(col("value"))).alias("nb_integers"),
        count_if(is_number(col("value"))).alias("nb_numbers"),
    )
    inferred_type = (
        when(col("nb_values") == 0, "empty")
        .when(col("nb_integers") == col("nb_values"), "integer")
        .when(col("nb_numbers") == col("nb_values"), "number")
        .otherwise("text")
    )
    is_expected_type = (
        when(
            col("column_name").startswith("id_"), inferred_type.isin("empty", "integer")
        )
        .when(col("column_name") == "montant", inferred_type != "text")
        .otherwise(True)
    )
    return counts.withColumns(
        {"inferred_type": inferred_type, "as_expected": is_expected_type}
    )


def email_domains(clients: DataFrame) -> DataFrame:
    """Count clients per email domain: in total, with a valid address, and sharing a valid address."""
    email_counts = clients.groupBy("email", "is_email_valid").agg(
        F.count("*").alias("holders")
    )
    domain = when(col("email").contains("@"), substring_index("email", "@", -1))
    valid_count = when(col("is_email_valid"), col("holders")).otherwise(0)
    domain_stats = email_counts.groupBy(domain.alias("domain")).agg(
        F.sum("holders").alias("nb_clients"),
        F.sum(valid_count).alias("nb_valid"),
        F.sum(when(valid_count > 1, valid_count).otherwise(0)).alias("nb_shared"),
    )
    return domain_stats.withColumn("valid_pct", percent("nb_valid", "nb_clients"))


def feed_delivery_stats(purchase_feed: DataFrame) -> DataFrame:
    """Compute message counts, redeliveries and delivery latency in whole hours per arrival day."""
    purchased_at = parse_timestamp(col("date_achat"))
    received_at = col("received_at")
    delay_hours = floor(seconds_between(purchased_at, received_at) / 3_600)
    messages = (
        purchase_feed.groupBy("feed_id", received_at, "date_achat")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("delay", when(purchased_at <= received_at, delay_hours))
    )
    return messages.groupBy(day_of("received_at").alias("received_day")).agg(
        F.count("*").alias("nb_messages"),
        F.sum(col("deliveries") - 1).alias("nb_redeliveries"),
        count_if(isnull("delay")).alias("nb_misdated"),
        # Exact percentiles are cheap: Spark keeps one counter per distinct value, and delays are whole hours.
        median("delay").alias("median_delay_hours"),
        percentile("delay", 0.95).alias("p95_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
    )
