"""The client and purchase feeds, as incremental loads or file streams."""

import time
import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from commerce_lake.functions.dates import timestamp_literal
from commerce_lake.operators.keys import union_by_name
from commerce_lake.schemas import FEED_ORDER, Table
from commerce_lake.sources.files import Files


def split_into_loads(feeds: list[DataFrame], num_loads: int) -> list[list[DataFrame]]:
    """Split archived feeds into equal arrival-time intervals; each load has a slice of each feed."""
    if num_loads < 1:
        raise ValueError(f"nb_loads must be at least 1, not {num_loads}")
    if num_loads == 1:
        return [feeds]
    received = col("received_at")
    arrival_times = union_by_name(feed.select(received) for feed in feeds)
    first, last = arrival_times.agg(F.min(received), F.max(received)).first()
    if first is None:
        return [feeds]
    bounds = [
        timestamp_literal(first + (last - first) * n / num_loads)
        for n in range(num_loads)
    ]
    conditions = [
        (received >= start) & (received < end) for start, end in pairwise(bounds)
    ]
    return [
        [feed.filter(cond) for feed in feeds]
        for cond in (*conditions, received >= bounds[-1])
    ]


def deliver_in_order(feed_rows: DataFrame, inbox: str) -> None:
    """Write feed rows to an inbox so a stream reads the files in feed order at any batch size.

    File streams order by modification time, so each file gets a later timestamp than the last.
    """
    files = Files(feed_rows.sparkSession)
    staging_path = f"{inbox}/_pending/{uuid.uuid4().hex}"
    feed_rows.repartitionByRange(*FEED_ORDER).write.parquet(staging_path)
    for name in files.names(staging_path):
        if name.startswith("part-"):
            time.sleep(0.001)
            files.set_modified(f"{staging_path}/{name}", time.time_ns() // 10**6)
            files.rename(f"{staging_path}/{name}", f"{inbox}/{name}")


def read_inbox(
    spark: SparkSession, feed: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the feed's declared schema."""
    Files(spark).make_folder(folder)
    # By default Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.schema(feed.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
