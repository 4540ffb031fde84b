"""Bronze ingestion of raw purchase feed messages, deduplicated and partitioned by arrival day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from commerce_lake.functions.dates import day_of
from commerce_lake.operators.keys import filter_new_rows, prune_to_load_dates
from commerce_lake.schemas import PURCHASE_FEED
from commerce_lake.sources.files import Files


def read_landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze messages, including the ``received_day`` partition column."""
    return spark.read.schema(f"{PURCHASE_FEED.ddl}, received_day date").parquet(path)


def land_feed(feed: DataFrame, path: str) -> DataStreamWriter:
    """Build a stream that appends the messages not already stored at ``path``.

    A redelivered message keeps its original arrival time, so deduplication only needs to check the
    day partitions present in the batch. This is idempotent on batch replay, needs no streaming
    state and, unlike a watermark, never drops a late message as if it were a duplicate.
    """
    Files(feed.sparkSession).make_folder(path)

    def append_new_messages(batch: DataFrame, _: int) -> None:
        existing = prune_to_load_dates(
            read_landed_messages(batch.sparkSession, path), batch, "received_day"
        )
        new_messages = filter_new_rows(batch.distinct(), existing, ["feed_id"])
        new_messages.hint("rebalance", "received_day").write.parquet(
            path, "append", "received_day"
        )

    writer = feed.withColumn("received_day", day_of("received_at")).writeStream
    return writer.foreachBatch(append_new_messages).option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
