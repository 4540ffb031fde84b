"""Materialize intermediate tables for multi-step corpus processing jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    The output survives executor loss, so upstream shuffle files can be deleted immediately. A
    multi-step job then only needs enough local disk for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
